WITH known AS {{vocabulary}}, texts AS MATERIALIZED (
  SELECT job_id, ' ' || lower(model_text) || ' ' AS body FROM {{training_rows}}
), counted(lexicon, count_no) AS (
  VALUES ('ai_ml', 0), ('data_science', 1), ('comp_bio', 2), ('biotech_domain', 3), ('tools', 4),
         ('ai_ml', 5), ('data_science', 5), ('comp_bio', 5), ('tools', 5)
)
SELECT job_id, term_index AS feature_index, weight AS value FROM {{tfidf_weights}}
JOIN known USING (term)
UNION ALL
SELECT job_id, (count_no + (SELECT count(*) FROM known))::INT, count(*)::DOUBLE
FROM texts JOIN (lexicon_terms JOIN counted USING (lexicon)) ON contains(body, term)
GROUP BY job_id, count_no
