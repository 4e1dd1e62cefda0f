WITH demands AS (
  SELECT DISTINCT job_id, coalesce(company_id::VARCHAR, '') AS employer,
         coalesce(skill_name, '') AS skill, 1 AS one
  FROM postings JOIN job_skills USING (job_id) LEFT JOIN skills USING (skill_abr)
)
SELECT 'cell' AS kind, employer, skill, count(one) AS n
FROM (SELECT DISTINCT employer FROM demands)
CROSS JOIN (SELECT DISTINCT skill FROM demands)
LEFT JOIN demands USING (employer, skill)
GROUP BY ALL
UNION ALL SELECT 'row_total', employer, 'All', count(*) FROM demands GROUP BY ALL
UNION ALL SELECT 'column_total', 'All', skill, count(*) FROM demands GROUP BY ALL
UNION ALL SELECT 'total', 'All', 'All', count(*) FROM demands
