SELECT job_id, strong_bio_industry_count, weak_bio_industry_count, bio_job_count,
       computational_job_count, strong_title_count, company_bio_count, company_computational_count,
       exclude_title, biotech_score, computational_score,
       CASE WHEN is_core THEN 'core' WHEN is_computational THEN 'computational'
            WHEN is_broad THEN 'broad' ELSE 'none' END AS deepest_pool
FROM {{scored_rows}}
