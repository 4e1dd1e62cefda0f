WITH tidy AS {{normalized_labels}}, pairs(crosstab, row_value, column_value, one) AS (
  SELECT 'label_by_confidence', label, confidence, 1 FROM tidy
  UNION ALL SELECT 'label_by_intensity', label, intensity, 1 FROM tidy
  UNION ALL SELECT 'core_role_by_intensity', role, intensity, 1 FROM tidy WHERE label = 'Core'
)
SELECT crosstab, 'cell' AS kind, row_value, column_value, count(one) AS n
FROM (SELECT DISTINCT crosstab, row_value FROM pairs)
JOIN (SELECT DISTINCT crosstab, column_value FROM pairs) USING (crosstab)
LEFT JOIN pairs USING (crosstab, row_value, column_value)
GROUP BY ALL
UNION ALL SELECT crosstab, 'row_total', row_value, 'All', count(*) FROM pairs GROUP BY ALL
UNION ALL SELECT crosstab, 'column_total', 'All', column_value, count(*) FROM pairs GROUP BY ALL
UNION ALL SELECT crosstab, 'total', 'All', 'All', count(one)
FROM unnest(['label_by_confidence', 'label_by_intensity', 'core_role_by_intensity']) known(crosstab)
LEFT JOIN pairs USING (crosstab)
GROUP BY ALL
