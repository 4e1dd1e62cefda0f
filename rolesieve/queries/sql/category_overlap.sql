WITH matched AS (
  SELECT DISTINCT job_id, lexicon AS taxonomy, category AS matched_category,
         if(lexicon = 'science_taxonomy', taxonomy_category, wrc_category) AS assigned_category
  FROM {{classified_pool}} JOIN postings USING (job_id)
  JOIN lexicon_terms ON contains(lower(concat(title, ' ', description)), term)
  WHERE lexicon IN ('science_taxonomy', 'work_taxonomy')
    AND category IS NOT NULL AND priority IS NOT NULL
), sizes AS (
  SELECT taxonomy, assigned_category, count(DISTINCT job_id) AS n_assigned FROM matched GROUP BY ALL
)
SELECT taxonomy, assigned_category, matched_category, count(*) AS n,
       100 * n / any_value(n_assigned) AS percent_of_assigned
FROM matched JOIN sizes USING (taxonomy, assigned_category)
GROUP BY taxonomy, assigned_category, matched_category
