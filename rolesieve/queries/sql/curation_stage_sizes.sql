WITH written AS (
  SELECT 'master' AS stage, job_id FROM {{master_rows}}
  UNION ALL SELECT pool, job_id FROM {{candidate_pools}}
  UNION ALL SELECT unnest(['classified', 'batches']), job_id FROM {{domain_postings}}
)
SELECT stage, count(job_id) AS n_rows, count(DISTINCT job_id) AS n_jobs,
       coalesce(sum(length(description)), 0)::BIGINT AS description_chars,
       CASE stage WHEN 'batches' THEN ceil(n_rows / 40)::BIGINT END AS n_batches
FROM unnest(['master', 'broad', 'computational', 'core', 'classified', 'batches']) stages(stage)
LEFT JOIN written USING (stage) LEFT JOIN postings USING (job_id)
GROUP BY stage
