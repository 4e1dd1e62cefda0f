WITH placed AS (
  SELECT job_id,
         CASE WHEN is_core THEN 'core' WHEN is_computational THEN 'computational'
              WHEN is_broad THEN 'broad' ELSE 'none' END AS deepest_pool,
         CASE WHEN by_industry AND by_keyword THEN 'both' WHEN by_industry THEN 'industry'
              WHEN by_keyword THEN 'keyword' ELSE 'neither' END AS filter_reason
  FROM {{posting_pools}} LEFT JOIN {{domain_postings}} USING (job_id)
)
SELECT deepest_pool, filter_reason, count(job_id) AS n,
       100 * n / nullif(sum(n) OVER (PARTITION BY deepest_pool), 0) AS percent_of_pool
FROM unnest(['core', 'computational', 'broad', 'none']) pools(deepest_pool)
CROSS JOIN unnest(['both', 'industry', 'keyword', 'neither']) reasons(filter_reason)
LEFT JOIN placed USING (deepest_pool, filter_reason)
GROUP BY deepest_pool, filter_reason
