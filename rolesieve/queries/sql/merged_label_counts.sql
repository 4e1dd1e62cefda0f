WITH merged AS {{merged_labels}}, counts(field, text_value, number_value, n) AS (
  SELECT 'label', ai_manual_label, NULL::DOUBLE, count(*) FROM merged GROUP BY ai_manual_label
  UNION ALL SELECT 'role', ai_role, NULL, count(*) FROM merged GROUP BY ai_role
  UNION ALL SELECT 'confidence', NULL, ai_confidence, count(*) FROM merged GROUP BY ai_confidence
)
SELECT field,
       (row_number() OVER (PARTITION BY field
                           ORDER BY n DESC, text_value NULLS LAST, number_value NULLS LAST))::INT
         AS place,
       text_value, number_value, n
FROM counts
QUALIFY field <> 'role' OR place <= 20
