SELECT level, count(label) AS n, 100 * n / nullif(sum(n) OVER (), 0) AS percent,
       count(*) FILTER (label = 'Core') AS n_core,
       count(*) FILTER (label = 'Adjacent') AS n_adjacent,
       count(*) FILTER (label = 'Company-context only') AS n_context,
       count(*) FILTER (label = 'Exclude') AS n_exclude
FROM unnest(['None', 'Low', 'Moderate', 'High']) known(level)
LEFT JOIN {{integration_levels}} USING (level)
GROUP BY level
