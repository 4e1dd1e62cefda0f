WITH tokens AS (
  SELECT job_id, unnest(found) AS word, generate_subscripts(found, 1) AS word_no
  FROM (SELECT job_id,
          regexp_extract_all(lower(concat(title, ' | ', description)), '[\pL\pN_]{2,}') AS found
        FROM postings)
), kept AS (
  SELECT job_id, word, word || ' ' || lead(word) OVER (PARTITION BY job_id ORDER BY word_no) AS pair
  FROM tokens WHERE word NOT IN (SELECT term FROM lexicon_terms WHERE lexicon = 'stop_words')
)
SELECT job_id, word AS term, 1 AS n_words FROM kept
UNION ALL SELECT job_id, pair, 2 FROM kept WHERE pair IS NOT NULL
