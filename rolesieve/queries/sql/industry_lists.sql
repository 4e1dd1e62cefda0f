SELECT job_id,
       coalesce(string_agg(DISTINCT industry_name, '; ' ORDER BY industry_name), '')
         AS job_industry_names
FROM job_industries LEFT JOIN industries USING (industry_id)
GROUP BY job_id
