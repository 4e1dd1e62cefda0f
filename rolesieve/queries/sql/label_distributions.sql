WITH reported AS (
  SELECT label, intensity, role, confidence, needs_human_review,
         if(label = 'Adjacent', role, NULL) AS adjacent_role,
         if(label = 'Core', role, NULL) AS core_role,
         if(label = 'Core', company, NULL) AS core_company,
         if(label = 'Core', title, NULL) AS core_title,
         if(label = 'Core', industry, NULL) AS core_industry
  FROM {{normalized_labels}}
)
SELECT report, value, count(*) AS n,
       if(report = 'core_title', NULL, n / sum(n) OVER (PARTITION BY report) * 100) AS percent
FROM reported UNPIVOT (value FOR report IN (COLUMNS(*)))
GROUP BY report, value
