WITH sizes AS (
  SELECT target, class_name, count(*) AS n
  FROM (SELECT t.label AS relevance, level
        FROM {{training_rows}} t JOIN {{integration_levels}} USING (job_id))
  UNPIVOT (class_name FOR target IN (relevance, level))
  GROUP BY ALL
)
SELECT *, sum(n) OVER classes / (count(*) OVER classes * n) AS weight,
       least(5, min(n) OVER classes)::INT AS n_folds, min(n) OVER classes >= 2 AS can_validate
FROM sizes
WINDOW classes AS (PARTITION BY target)
