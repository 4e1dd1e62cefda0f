WITH counts AS (
  SELECT term, count(DISTINCT job_id) AS n_docs, count(*) AS n_occurrences FROM {{training_terms}}
  GROUP BY term
), kept AS (
  SELECT * FROM counts, (SELECT count(*) AS n FROM {{training_rows}})
  WHERE n_docs >= 2 AND n_docs <= 0.9 * n
  ORDER BY n_occurrences DESC, term LIMIT 30000
)
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, n_docs, n_occurrences,
       ln((1 + n) / (1 + n_docs)) + 1 AS idf
FROM kept
