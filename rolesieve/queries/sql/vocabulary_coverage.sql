WITH counts AS (
  SELECT job_id, term, term_index, (1 + ln(count(*))) * idf AS raw
  FROM {{posting_terms}} LEFT JOIN {{vocabulary}} USING (term)
  GROUP BY job_id, term, term_index, idf
), weights AS (
  SELECT *, raw / sqrt(sum(raw * raw) OVER (PARTITION BY job_id)) AS weight FROM counts
)
SELECT job_id, count(weight)::INT AS n_known, (count(term) - count(weight))::INT AS n_unseen,
       coalesce(sum(weight), 0) AS weight_sum, coalesce(max(weight), 0) AS max_weight,
       coalesce(sum(term_index * weight), 0) AS index_weight_sum
FROM postings LEFT JOIN weights USING (job_id)
GROUP BY job_id
