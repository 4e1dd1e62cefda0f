WITH context AS (
  SELECT job_id, job_skill_names, company_industry_names, company_specialities,
         min(company_description) AS about
  FROM {{master_rows}} GROUP BY ALL
), joined AS (
  SELECT job_id,
         concat(title_for_agent, ' | ', job_skill_names, ' | ', description_for_agent, ' | ',
                company_industry_names, ' | ', company_specialities, ' | ', about) AS body
  FROM reviewed_labels LEFT JOIN context USING (job_id)
)
SELECT job_id, {{squeeze:body}} AS context_text FROM joined
