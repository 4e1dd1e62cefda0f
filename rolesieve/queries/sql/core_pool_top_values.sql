WITH core AS (
  SELECT title, job_industry_names, company_industry_names FROM {{scored_rows}} WHERE is_core
), counts AS (
  SELECT field, value, count(*) AS n FROM core UNPIVOT (value FOR field IN (COLUMNS(*)))
  GROUP BY ALL
)
SELECT field, (row_number() OVER (PARTITION BY field ORDER BY n DESC, value))::INT AS place,
       value, n
FROM counts
QUALIFY place <= if(field = 'title', 80, 60)
