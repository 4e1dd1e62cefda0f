SELECT report AS chart,
       (row_number() OVER (PARTITION BY report ORDER BY
          CASE report WHEN 'label' THEN -n
                      WHEN 'intensity'
                          THEN try_cast(regexp_extract(value, '^[0-9]+(\.[0-9]+)?$') AS DOUBLE)
                      ELSE n END NULLS LAST, value))::INT AS bar_no,
       value AS category, n
FROM {{label_distributions}}
WHERE report IN ('label', 'core_role', 'adjacent_role', 'intensity')
