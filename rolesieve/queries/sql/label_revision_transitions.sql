WITH histories AS (
  SELECT list({{strip:ai_manual_label}} ORDER BY source_batch_file, row_no) AS seen
  FROM {{label_records}} WHERE job_id IS NOT NULL GROUP BY job_id HAVING count(*) > 1
)
SELECT seen[1] AS first_label, seen[-1] AS last_label, count(*) AS n_jobs,
       sum(len(seen))::BIGINT AS n_records,
       sum(len([i FOR i IN range(1, len(seen)) IF seen[i] <> seen[i + 1]]))::BIGINT AS n_changes
FROM histories
GROUP BY ALL
