SELECT job_id, company_id, job_skill_names, job_industry_names, company_name_from_company_file,
       company_description, company_city, company_state, company_country, company_industry_names,
       company_specialities,
       lower(concat(title, ' ', description, ' ', skills_desc, ' ', job_skill_names, ' ',
                    job_industry_names, ' ', company_description, ' ', company_industry_names, ' ',
                    company_specialities)) AS combined_text_full
FROM {{master_rows}}
