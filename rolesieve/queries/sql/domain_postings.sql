SELECT * FROM (
  SELECT job_id,
         EXISTS (FROM job_industries i WHERE i.job_id = p.job_id AND industry_id IN (12, 15, 3238))
           AS by_industry,
         regexp_matches(lower(concat(title, ' ', description)),
           'biotech|genomic|crispr|gene therapy|cell therapy|bioinformatic|synthetic biology|'
           || 'biomanufacturing|molecular biology|life science|pharma|clinical trial|biopharma|'
           || 'proteomic|multi-omic|rna therapeutic|mrna|nucleic acid|drug discovery|biologics|gmp|'
           || 'genome editing') AS by_keyword
  FROM postings p
)
WHERE by_industry OR by_keyword
