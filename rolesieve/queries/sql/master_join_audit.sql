WITH joins(left_table, right_table, key_name) AS (
  VALUES ('job_skills', 'skills', 'skill_abr'),
         ('job_industries', 'industries', 'industry_id'),
         ('postings', 'job_skills', 'job_id'),
         ('postings', 'job_industries', 'job_id'),
         ('postings', 'companies', 'company_id'),
         ('postings', 'company_industries', 'company_id'),
         ('postings', 'company_specialities', 'company_id')
), keyed(table_name, key_name, key_value) AS (
  SELECT 'postings', 'company_id', company_id::VARCHAR FROM postings
  UNION ALL SELECT 'postings', 'job_id', job_id::VARCHAR FROM postings
  UNION ALL SELECT 'companies', 'company_id', company_id::VARCHAR FROM companies
  UNION ALL SELECT 'job_skills', 'job_id', job_id::VARCHAR FROM job_skills
  UNION ALL SELECT 'job_skills', 'skill_abr', skill_abr::VARCHAR FROM job_skills
  UNION ALL SELECT 'skills', 'skill_abr', skill_abr::VARCHAR FROM skills
  UNION ALL SELECT 'job_industries', 'industry_id', industry_id::VARCHAR FROM job_industries
  UNION ALL SELECT 'job_industries', 'job_id', job_id::VARCHAR FROM job_industries
  UNION ALL SELECT 'industries', 'industry_id', industry_id::VARCHAR FROM industries
  UNION ALL SELECT 'company_industries', 'company_id', company_id::VARCHAR FROM company_industries
  UNION ALL SELECT 'company_specialities', 'company_id', company_id::VARCHAR
  FROM company_specialities
), sizes AS (
  SELECT *, count(*) AS n FROM keyed GROUP BY ALL
), partnered AS (
  SELECT left_table, right_table, k.table_name = left_table AS is_left, k.key_value,
         coalesce(other.n, 0) AS n_partners
  FROM joins j
  LEFT JOIN keyed k ON k.key_name = j.key_name AND k.table_name IN (left_table, right_table)
  LEFT JOIN sizes other ON other.key_name = k.key_name AND other.key_value = k.key_value
       AND other.table_name = if(k.table_name = left_table, right_table, left_table)
)
SELECT left_table, right_table, count(*) FILTER (is_left) AS n_left,
       count(*) FILTER (is_left AND key_value IS NULL) AS n_null_key,
       count(key_value) FILTER (is_left AND n_partners = 0) AS n_unmatched,
       count(*) FILTER (is_left AND n_partners = 1) AS n_single,
       count(*) FILTER (is_left AND n_partners > 1) AS n_multiple,
       count(*) FILTER (NOT is_left AND n_partners = 0) AS n_right_unused
FROM partnered
GROUP BY ALL
