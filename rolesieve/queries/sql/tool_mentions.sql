SELECT job_id,
       regexp_matches(lower(body), 'machine learning|artificial intelligence|deep learning|'
         || 'generative ai|neural network|\b(llm|nlp)\b') AS ai_ml_mention,
       regexp_matches(lower(body), '\bpython\b') AS python_mention,
       regexp_matches(lower(body), '\bsas\b') AS sas_mention,
       len(regexp_extract_all(body, '\b(IND|NDA)\b'))::INT AS ind_nda_hits
FROM (SELECT job_id, concat(title, ' ', description) AS body FROM postings)
