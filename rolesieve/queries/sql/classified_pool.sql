WITH matches AS (
  SELECT job_id,
         first(category ORDER BY priority, category) FILTER (lexicon = 'science_taxonomy')
           AS science,
         first(category ORDER BY priority, category) FILTER (lexicon = 'work_taxonomy') AS work_role
  FROM (SELECT job_id, lower(concat(title, ' ', description)) AS body FROM postings)
  JOIN lexicon_terms ON contains(body, term)
  WHERE category IS NOT NULL AND priority IS NOT NULL
  GROUP BY job_id
)
SELECT job_id, coalesce(science, 'General Biotech / Other') AS taxonomy_category,
       coalesce(work_role, 'Other / Unclassified') AS wrc_category,
       ai_ml_mention, python_mention, sas_mention, ind_nda_hits
FROM {{domain_postings}} JOIN {{tool_mentions}} USING (job_id) LEFT JOIN matches USING (job_id)
