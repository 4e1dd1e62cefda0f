WITH texts AS MATERIALIZED (
  SELECT job_id, ' ' || lower({{squeeze:concat(title, ' | ', description)}}) || ' ' AS body
  FROM postings
)
SELECT job_id, (count(*) FILTER (lexicon = 'ai_ml'))::INT AS ai_ml_term_count,
       (count(*) FILTER (lexicon = 'data_science'))::INT AS data_science_term_count,
       (count(*) FILTER (lexicon = 'comp_bio'))::INT AS comp_bio_term_count,
       (count(*) FILTER (lexicon = 'biotech_domain'))::INT AS biotech_domain_term_count,
       (count(*) FILTER (lexicon = 'tools'))::INT AS tools_framework_count,
       (count(*) FILTER (lexicon IN ('ai_ml', 'data_science', 'comp_bio', 'tools')))::INT
         AS total_computational_signals
FROM texts LEFT JOIN lexicon_terms ON contains(body, term)
GROUP BY job_id
