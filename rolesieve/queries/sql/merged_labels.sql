SELECT job_id, agent_row_id, title_for_agent, ai_manual_label, ai_role, ai_confidence, ai_notes,
       source_batch_file, row_no
FROM {{label_records}}
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY source_batch_file DESC, row_no DESC) = 1
