WITH dated AS (
  SELECT job_id, epoch_ms(try_cast(regexp_extract(original_listed_time, '^([0-9]{1,13})(\.0)?$', 1)
                                   AS BIGINT))::DATE AS listed_on
  FROM postings
)
SELECT coalesce(strftime(listed_on, '%Y-%m'), 'unknown') AS listed_month, count(*) AS n_postings,
       count(by_keyword) AS n_domain, count(by_keyword) FILTER (ai_ml_mention) AS n_domain_ai,
       min(listed_on) AS first_day, max(listed_on) AS last_day
FROM dated JOIN {{tool_mentions}} USING (job_id) LEFT JOIN {{domain_postings}} USING (job_id)
GROUP BY ALL
