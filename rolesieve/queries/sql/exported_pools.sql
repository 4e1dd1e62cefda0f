WITH members AS (
  SELECT * FROM {{scored_rows}}, (VALUES ('broad'), ('computational'), ('core')) pools(pool)
  WHERE CASE pool WHEN 'broad' THEN is_broad WHEN 'core' THEN is_core ELSE is_computational END
)
SELECT pool, job_id, nullif(company_name, '') AS company_name, nullif(title, '') AS title,
       nullif(description, '') AS description, nullif(location, '') AS location,
       nullif(formatted_experience_level, '') AS formatted_experience_level, normalized_salary,
       nullif(original_listed_time, '') AS original_listed_time,
       nullif(listed_time, '') AS listed_time, nullif(job_posting_url, '') AS job_posting_url,
       nullif(job_skill_names, '') AS job_skill_names,
       nullif(job_industry_names, '') AS job_industry_names,
       nullif(company_description, '') AS company_description,
       nullif(company_industry_names, '') AS company_industry_names,
       nullif(company_specialities, '') AS company_specialities,
       biotech_score, computational_score, strong_bio_industry_count, weak_bio_industry_count,
       bio_job_count, computational_job_count, strong_title_count, company_bio_count,
       company_computational_count, exclude_title
FROM members
