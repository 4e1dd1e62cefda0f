SELECT count(*) AS n_total, count(*) FILTER (biotech_score >= 3 AND exclude_title) AS n_vetoed,
       count(*) FILTER (is_broad) AS n_broad, count(*) FILTER (is_computational) AS n_computational,
       count(*) FILTER (is_core) AS n_core
FROM {{scored_rows}}
