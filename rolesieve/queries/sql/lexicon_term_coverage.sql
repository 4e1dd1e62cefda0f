WITH present AS (
  SELECT hit.lexicon, hit.term, is_core,
         len([h FOR h IN hits IF h.lexicon = hit.lexicon]) AS n_of_list
  FROM (SELECT unnest(hits) AS hit, hits, is_core FROM {{scored_rows}})
)
SELECT lexicon, term, count(n_of_list) AS n_rows, count(*) FILTER (n_of_list = 1) AS n_sole,
       count(*) FILTER (is_core) AS n_core
FROM lexicon_terms LEFT JOIN present USING (lexicon, term)
WHERE lexicon IN ('strong_bio_industry', 'weak_bio_industry', 'bio_job', 'computational_job',
                  'strong_title', 'company_bio', 'company_computational', 'exclude_title')
GROUP BY ALL
