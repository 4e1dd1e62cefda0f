WITH texts AS (
  SELECT *, lower(concat(' ', title_for_agent, ' ')) AS heading,
         lower(concat(' ', title_for_agent, ' ', description_for_agent, ' ')) AS body
  FROM reviewed_labels
), flagged AS (
  SELECT *,
         EXISTS (FROM lexicon_terms WHERE lexicon = 'core_evidence' AND contains(body, term))
           AS has_strong_core_evidence,
         EXISTS (FROM lexicon_terms WHERE lexicon = 'business_title' AND contains(heading, term))
           AS business_fp_title,
         EXISTS (FROM lexicon_terms WHERE lexicon = 'service_title' AND contains(heading, term))
           AS exclude_fp_title
  FROM texts
), decided AS (
  SELECT *, CASE WHEN agent_loop_final_label = 'Core' AND NOT has_strong_core_evidence THEN
              CASE WHEN exclude_fp_title THEN 'Exclude'
                   WHEN business_fp_title THEN 'Company-context only' END
            END AS new_label
  FROM flagged
)
SELECT job_id, has_strong_core_evidence, business_fp_title, exclude_fp_title,
       coalesce(new_label, agent_loop_final_label, '') AS clean_label,
       if(new_label IS NULL, replace(coalesce(agent_loop_final_intensity, ''), '.0', ''), '0')
         AS clean_intensity,
       coalesce(new_label, agent_loop_final_role, '') AS clean_role,
       if(new_label IS NULL, coalesce(qc_decision_reason, ''),
          'Post-QC: ' || if(new_label = 'Exclude',
                            'patient-care/service/technician', 'business/admin/operations')
          || ' role without explicit Core evidence.') AS clean_notes
FROM decided
