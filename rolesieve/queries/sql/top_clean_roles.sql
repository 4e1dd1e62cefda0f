SELECT (row_number() OVER (ORDER BY count(*) DESC, clean_role))::INT AS place, clean_role AS value,
       count(*) AS n
FROM {{cleaned_labels}}
GROUP BY clean_role
QUALIFY place <= 30
