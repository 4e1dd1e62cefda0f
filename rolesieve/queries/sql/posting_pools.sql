SELECT job_id, bool_or(is_broad) AS is_broad, bool_or(is_computational) AS is_computational,
       bool_or(is_core) AS is_core
FROM {{scored_rows}}
GROUP BY job_id
