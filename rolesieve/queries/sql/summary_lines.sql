WITH counts AS {{label_distributions}}
SELECT 1 AS line_no,
       format('- Broad biotech/life-science candidate pool: {:,} job postings',
           coalesce(sum(n), 0)::BIGINT)
         AS line
FROM counts WHERE report = 'label'
UNION ALL
SELECT line_no, format('- {}: {:,} ({:.1f}%)', label, coalesce(n, 0), coalesce(percent, 0))
FROM (VALUES (2, 'Core'), (3, 'Adjacent'), (4, 'Company-context only'), (5, 'Exclude'))
    known(line_no, label)
LEFT JOIN counts ON report = 'label' AND value = label
UNION ALL
SELECT (5 + row_number() OVER (ORDER BY n DESC, value))::INT AS line_no,
       format('- {}: {:,} ({:.1f}% of Core)', value, n, percent)
FROM counts WHERE report = 'core_role'
QUALIFY line_no <= 15
