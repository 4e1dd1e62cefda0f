WITH members AS (
  SELECT job_id, 'all' AS pool FROM postings UNION SELECT job_id, pool FROM {{candidate_pools}}
), labelled AS (
  SELECT job_id, pool, label FROM members JOIN {{integration_levels}} USING (job_id)
)
SELECT pool, label, count(job_id) AS n,
       100 * n / nullif(sum(n) OVER (PARTITION BY pool), 0) AS percent_of_pool,
       100 * n / nullif(sum(if(pool = 'all', n, 0)) OVER (PARTITION BY label), 0)
         AS percent_of_label
FROM unnest(['all', 'broad', 'computational', 'core']) pools(pool)
CROSS JOIN unnest(['Core', 'Adjacent', 'Company-context only', 'Exclude']) known(label)
LEFT JOIN labelled USING (pool, label)
GROUP BY pool, label
