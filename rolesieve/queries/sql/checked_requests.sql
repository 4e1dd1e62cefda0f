-- DuckDB is more lenient than RFC 8259 about NaN, trailing commas and repeated names.
WITH requests AS (
  SELECT request_id, count(*) AS n_deliveries, min(if(json_valid(body), body, NULL)) AS doc
  FROM predict_requests GROUP BY request_id
)
SELECT request_id, n_deliveries,
       CASE WHEN doc IS NULL THEN 'malformed'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
            WHEN json_type(doc, '$.title') <> 'VARCHAR'
                OR json_type(doc, '$.description') <> 'VARCHAR'
              THEN 'wrong_type'
            ELSE 'ok' END AS status,
       if(status = 'ok',
          {{squeeze:concat(doc ->> '$.title', ' | ', doc ->> '$.description')}}, NULL)
         AS model_text
FROM requests
