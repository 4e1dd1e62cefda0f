SELECT job_id, company_id, nullif(company_name, '') AS company_name, nullif(title, '') AS title,
       nullif(description, '') AS description, nullif(skills_desc, '') AS skills_desc,
       nullif(location, '') AS location, normalized_salary,
       nullif(remote_allowed, '') AS remote_allowed, nullif(listed_time, '') AS listed_time
FROM postings
