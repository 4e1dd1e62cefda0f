WITH pool AS {{domain_postings}},
came_back AS (SELECT job_id FROM {{label_records}} WHERE job_id IS NOT NULL),
ids AS (SELECT job_id FROM pool UNION FROM came_back UNION SELECT job_id FROM reviewed_labels)
SELECT CASE WHEN ids.job_id IN (SELECT job_id FROM pool) THEN 'in_pool'
            WHEN ids.job_id IN (SELECT job_id FROM postings) THEN 'outside_pool'
            ELSE 'unknown_posting' END AS pool_state,
       ids.job_id IN (FROM came_back) AS returned,
       CASE WHEN r.job_id IS NULL THEN 'missing'
            WHEN {{strip:agent_loop_final_label}}
                 IN ('Core', 'Adjacent', 'Company-context only', 'Exclude') THEN 'valid'
            ELSE 'invalid' END AS review_state,
       count(*) AS n_jobs
FROM ids LEFT JOIN reviewed_labels r ON r.job_id = ids.job_id
GROUP BY ALL
