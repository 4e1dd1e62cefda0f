WITH pool AS {{classified_pool}}, cells AS (
  SELECT taxonomy_category AS science, wrc_category AS work_role, count(job_id) AS n_cell
  FROM (SELECT DISTINCT taxonomy_category FROM pool)
  CROSS JOIN (SELECT DISTINCT wrc_category FROM pool)
  LEFT JOIN pool USING (taxonomy_category, wrc_category)
  GROUP BY ALL
)
SELECT ['cell', 'row_total', 'column_total', 'total'][grouping(science, work_role) + 1] AS kind,
       coalesce(science, 'All') AS taxonomy_category, coalesce(work_role, 'All') AS wrc_category,
       coalesce(sum(n_cell), 0)::BIGINT AS n,
       100 * n / nullif((SELECT count(*) FROM pool), 0) AS percent
FROM cells
GROUP BY CUBE (science, work_role)
