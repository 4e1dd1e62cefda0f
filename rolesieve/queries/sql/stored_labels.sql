SELECT job_id, ai_manual_label, ai_role, ai_confidence, source_batch_file, row_no,
       count(*) OVER job AS n_versions, min(modified_at::DATE) OVER job AS first_seen_on,
       max(modified_at::DATE) OVER job AS last_seen_on
FROM {{label_records}}
WINDOW job AS (PARTITION BY job_id)
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY source_batch_file DESC, row_no DESC) = 1
