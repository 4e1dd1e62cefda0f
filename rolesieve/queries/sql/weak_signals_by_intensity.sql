SELECT code::INT AS intensity, count(*) AS n, avg(ai_ml_mention::INT) AS ai_ml_share,
       avg(python_mention::INT) AS python_share, avg(sas_mention::INT) AS sas_share,
       avg(ind_nda_hits) AS mean_ind_nda_hits
FROM {{tool_mentions}}
JOIN (SELECT job_id, {{strip:clean_intensity}} AS code FROM {{cleaned_labels}}) USING (job_id)
WHERE code IN ('0', '1', '2', '3')
GROUP BY code
