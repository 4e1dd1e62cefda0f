-- A token is a field with the comma or line break that ends it.
WITH texts AS (
  SELECT file_path, modified_at, regexp_replace(content, '^\x{feff}', '') || e'\r\n' AS body,
         '(?:"(?:[^"]|"")*")?(?:[^",\n][^,\n]*)?[,\n]' AS pattern
  FROM batch_files
), tokens AS (
  SELECT file_path, unnest(found) AS token, generate_subscripts(found, 1) AS token_no
  FROM (SELECT file_path,
               regexp_extract_all(regexp_extract(body, '^(?:' || pattern || ')*'), pattern) AS found
        FROM texts)
), fields AS (
  SELECT file_path, token_no, regexp_replace(token, '(,|\r?\n)$', '') AS raw,
         suffix(token, e'\n') AS ends_line,
         count(*) FILTER (suffix(token, e'\n')) OVER (
           PARTITION BY file_path ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
         ) AS line_no,
         regexp_extract(raw, '(?s)^(?:"((?:[^"]|"")*)")?(.*)$', ['quoted', 'rest']) AS parts
  FROM tokens
), lines AS (
  SELECT file_path, line_no,
         list(concat(replace(parts.quoted, '""', '"'), parts.rest) ORDER BY token_no) AS line
  FROM fields GROUP BY ALL HAVING bool_or(ends_line) AND (count(*) > 1 OR max(raw) <> '')
), files AS (
  SELECT file_path, list(line ORDER BY line_no) AS all_lines, max(len(line)) AS widest
  FROM lines GROUP BY ALL
)
SELECT file_path, modified_at,
       CASE WHEN NOT regexp_full_match(body, '(?:' || pattern || ')*') THEN 'open_quote'
            WHEN all_lines IS NULL THEN 'no_header'
            WHEN widest > len(all_lines[1]) THEN 'extra_fields' END AS error,
       if(error IS NULL, all_lines[1], NULL) AS header,
       if(error IS NULL, all_lines[2:], NULL) AS records,
       all_lines
FROM texts LEFT JOIN files USING (file_path)
