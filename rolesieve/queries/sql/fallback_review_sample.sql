SELECT job_id, wrc_category,
       (row_number() OVER (PARTITION BY wrc_category ORDER BY md5('42:' || job_id), job_id))::INT
         AS draw_no,
       count(*) OVER (PARTITION BY wrc_category) AS n_candidates, title
FROM {{classified_pool}} JOIN postings USING (job_id)
WHERE taxonomy_category = 'General Biotech / Other'
QUALIFY draw_no <= 40
