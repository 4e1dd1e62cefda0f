WITH records AS {{label_records}}
SELECT 'job_id' AS key_column, count(*) AS n_records, count(DISTINCT [job_id]) AS n_distinct,
       n_records - n_distinct AS n_surplus, n_records - count(job_id) AS n_null
FROM records
UNION ALL
SELECT 'agent_row_id', count(*), count(DISTINCT [agent_row_id]),
       count(*) - count(DISTINCT [agent_row_id]), count(*) - count(agent_row_id)
FROM records
