SELECT term, n_words, count(DISTINCT job_id) AS n_docs, count(*) AS n_occurrences
FROM {{posting_terms}}
GROUP BY ALL
