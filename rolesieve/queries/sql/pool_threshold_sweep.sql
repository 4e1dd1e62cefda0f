SELECT b::INT AS biotech_min, c::INT AS computational_min, count(job_id) AS n_broad,
       count(*) FILTER (computational_score >= c) AS n_computational,
       count(*) FILTER (computational_score >= c AND evidence) AS n_core
FROM range(1, 11) bs(b) CROSS JOIN range(1, 11) cs(c)
LEFT JOIN (SELECT * FROM {{scored_rows}} WHERE NOT exclude_title) ON biotech_score >= b
GROUP BY b, c
