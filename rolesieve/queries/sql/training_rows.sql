SELECT job_id, label,
       {{squeeze:concat(title_for_agent, ' | ', description_for_agent)}} AS model_text
FROM {{integration_levels}} JOIN reviewed_labels USING (job_id)
WHERE label IN ('Core', 'Adjacent', 'Company-context only', 'Exclude')
  AND lower({{strip:agent_loop_needs_human_review}}) IN ('no', 'false', '0', 'nan', 'none', '')
