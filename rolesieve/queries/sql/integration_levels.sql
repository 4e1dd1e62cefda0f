SELECT job_id, {{strip:clean_label}} AS label,
       coalesce(try_cast(regexp_extract({{strip:clean_intensity}}, '^[0-9]+(\.[0-9]+)?$')
                         AS DOUBLE), 0)
         AS intensity,
       CASE WHEN label IN ('Exclude', 'Company-context only') THEN 'None'
            WHEN label = 'Adjacent' THEN if(intensity <= 1, 'Low', 'Moderate')
            WHEN label = 'Core' THEN if(intensity <= 1, 'Moderate', 'High') END AS level
FROM {{cleaned_labels}}
