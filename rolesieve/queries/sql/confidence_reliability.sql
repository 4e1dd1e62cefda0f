SELECT ai_confidence, count(*) AS n_jobs,
       count(*) FILTER ({{strip:ai_manual_label}} = label) AS n_confirmed,
       n_confirmed / n_jobs AS confirmed_share
FROM {{merged_labels}} JOIN {{integration_levels}} USING (job_id)
WHERE label IN ('Core', 'Adjacent', 'Company-context only', 'Exclude')
GROUP BY ai_confidence
