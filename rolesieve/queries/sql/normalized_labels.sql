SELECT {{strip:clean_label}} AS label,
       regexp_replace({{strip:clean_intensity}}, '^([0-3])\.0$', '\1') AS intensity,
       {{strip:clean_role}} AS role, {{strip:agent_loop_confidence}} AS confidence,
       {{strip:agent_loop_needs_human_review}} AS needs_human_review,
       coalesce(company_name, '') AS company, coalesce(title_for_agent, '') AS title,
       coalesce(job_industry_names, '') AS industry
FROM {{cleaned_labels}} JOIN reviewed_labels USING (job_id)
LEFT JOIN {{industry_lists}} USING (job_id)
