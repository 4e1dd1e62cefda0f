WITH viewed AS (
  SELECT *, lower(concat(title)) AS title_view, lower(concat(job_industry_names)) AS industry_view,
         lower(concat(title, ' ', description, ' ', skills_desc, ' ', job_skill_names)) AS job_view,
         lower(concat(company_description, ' ', company_industry_names, ' ', company_specialities))
           AS company_view,
         (SELECT coalesce(list({'lexicon': lexicon, 'term': term}), []) FROM lexicon_terms)
           AS listed
  FROM {{master_rows}}
), searched AS (
  SELECT * EXCLUDE (listed), list_filter(listed, lambda t: contains(
           CASE WHEN t.lexicon IN ('strong_bio_industry', 'weak_bio_industry') THEN industry_view
                WHEN t.lexicon IN ('bio_job', 'computational_job') THEN job_view
                WHEN t.lexicon IN ('strong_title', 'exclude_title') THEN title_view
                WHEN t.lexicon IN ('company_bio', 'company_computational') THEN company_view
           END, t.term)) AS hits
  FROM viewed
), counted AS (
  SELECT *,
         len([h FOR h IN hits IF h.lexicon = 'strong_bio_industry'])::INT
           AS strong_bio_industry_count,
         len([h FOR h IN hits IF h.lexicon = 'weak_bio_industry'])::INT AS weak_bio_industry_count,
         len([h FOR h IN hits IF h.lexicon = 'bio_job'])::INT AS bio_job_count,
         len([h FOR h IN hits IF h.lexicon = 'computational_job'])::INT AS computational_job_count,
         len([h FOR h IN hits IF h.lexicon = 'strong_title'])::INT AS strong_title_count,
         len([h FOR h IN hits IF h.lexicon = 'company_bio'])::INT AS company_bio_count,
         len([h FOR h IN hits IF h.lexicon = 'company_computational'])::INT
           AS company_computational_count,
         len([h FOR h IN hits IF h.lexicon = 'exclude_title']) > 0 AS exclude_title
  FROM searched
)
SELECT *,
       3 * strong_bio_industry_count + weak_bio_industry_count + 2 * bio_job_count
         + company_bio_count AS biotech_score,
       3 * strong_title_count + 2 * computational_job_count + company_computational_count
         AS computational_score,
       strong_title_count >= 1 OR (bio_job_count >= 1 AND computational_job_count >= 1) AS evidence,
       biotech_score >= 3 AND NOT exclude_title AS is_broad,
       is_broad AND computational_score >= 3 AS is_computational,
       is_computational AND evidence AS is_core
FROM counted
