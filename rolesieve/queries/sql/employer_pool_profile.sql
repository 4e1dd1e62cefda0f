WITH pooled AS (
  SELECT * FROM postings JOIN {{posting_pools}} USING (job_id) WHERE company_id IS NOT NULL
), usual_names AS (
  SELECT company_id, company_name AS usual_name FROM pooled WHERE company_name IS NOT NULL
  GROUP BY company_id, company_name
  QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY count(*) DESC, company_name) = 1
), core_skills AS (
  SELECT company_id, string_agg(DISTINCT skill_name, '; ' ORDER BY skill_name) AS listed
  FROM pooled JOIN job_skills USING (job_id) JOIN skills USING (skill_abr)
  WHERE is_core GROUP BY company_id
)
SELECT company_id, usual_name AS company_name, count(*) AS n_postings,
       count(DISTINCT title) AS n_titles,
       count(*) FILTER (is_broad) AS n_broad, count(*) FILTER (is_computational) AS n_computational,
       count(*) FILTER (is_core) AS n_core, coalesce(listed, '') AS core_skill_names
FROM pooled LEFT JOIN usual_names USING (company_id) LEFT JOIN core_skills USING (company_id)
GROUP BY company_id, usual_name, listed
