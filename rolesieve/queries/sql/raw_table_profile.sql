WITH cells AS (
  SELECT 'postings' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM postings)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'companies' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM companies)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'job_skills' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM job_skills)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'skills' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM skills)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'job_industries' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM job_industries)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'industries' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM industries)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'company_industries' AS table_name, *
  FROM (SELECT COLUMNS(*)::VARCHAR FROM company_industries)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'company_specialities' AS table_name, *
  FROM (SELECT COLUMNS(*)::VARCHAR FROM company_specialities)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), declared AS (
  SELECT table_name, column_name, ordinal_position::INT AS column_no,
         (count(*) OVER (PARTITION BY table_name))::INT AS n_columns
  FROM information_schema.columns
  WHERE table_name IN ('postings', 'companies', 'job_skills', 'skills', 'job_industries',
                       'industries', 'company_industries', 'company_specialities')
)
SELECT d.*, count(c.column_name) AS n_rows, count(c.column_name) - count(cell) AS n_null,
       count(cell) FILTER ({{strip:cell}} = '') AS n_blank
FROM declared d LEFT JOIN cells c ON c.table_name = d.table_name AND c.column_name = d.column_name
GROUP BY ALL
