WITH counts AS (
  SELECT job_id, term, count(*)::INT AS tf, (1 + ln(tf)) * idf AS raw
  FROM {{training_terms}} JOIN {{vocabulary}} USING (term)
  GROUP BY job_id, term, idf
)
SELECT job_id, term, tf, raw / sqrt(sum(raw * raw) OVER (PARTITION BY job_id)) AS weight FROM counts
