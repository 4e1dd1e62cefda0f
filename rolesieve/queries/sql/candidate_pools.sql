SELECT pool, job_id, biotech_score, computational_score
FROM {{scored_rows}}, (VALUES ('broad'), ('computational'), ('core')) pools(pool)
WHERE CASE pool WHEN 'broad' THEN is_broad WHEN 'core' THEN is_core ELSE is_computational END
