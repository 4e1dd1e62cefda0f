WITH compared AS (
  SELECT c.*, coalesce(agent_loop_final_label, '') AS original,
         original = 'Core' AND NOT has_strong_core_evidence AS suspect
  FROM {{cleaned_labels}} c JOIN reviewed_labels USING (job_id)
)
SELECT 'label_before' AS measure, original AS value, count(*) AS n FROM compared GROUP BY original
UNION ALL SELECT 'label_after', clean_label, count(*) FROM compared GROUP BY clean_label
UNION ALL SELECT 'rule', 'business', count(*) FROM compared WHERE suspect AND business_fp_title
UNION ALL SELECT 'rule', 'service', count(*) FROM compared WHERE suspect AND exclude_fp_title
UNION ALL SELECT 'rule', 'changed', count(*) FROM compared WHERE clean_label <> original
