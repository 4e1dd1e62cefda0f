WITH skill_lists AS (
  SELECT job_id, coalesce(string_agg(DISTINCT skill_name, '; ' ORDER BY skill_name), '')
         AS job_skill_names
  FROM job_skills LEFT JOIN skills USING (skill_abr) GROUP BY job_id
), employer_industries AS (
  SELECT company_id, coalesce(string_agg(DISTINCT industry, '; ' ORDER BY industry), '') AS listed
  FROM company_industries GROUP BY company_id
), employer_specialities AS (
  SELECT company_id, coalesce(string_agg(DISTINCT speciality, '; ' ORDER BY speciality), '')
         AS listed
  FROM company_specialities GROUP BY company_id
)
SELECT p.*, job_skill_names, job_industry_names,
       c.name AS company_name_from_company_file, c.description AS company_description,
       c.city AS company_city, c.state AS company_state, c.country AS company_country,
       ei.listed AS company_industry_names, es.listed AS company_specialities
FROM postings p
LEFT JOIN skill_lists s ON s.job_id = p.job_id
LEFT JOIN {{industry_lists}} i ON i.job_id = p.job_id
LEFT JOIN companies c ON c.company_id = p.company_id
LEFT JOIN employer_industries ei ON ei.company_id = p.company_id
LEFT JOIN employer_specialities es ON es.company_id = p.company_id
