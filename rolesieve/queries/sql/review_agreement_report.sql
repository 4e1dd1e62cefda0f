WITH known(name) AS (
  SELECT unnest(['Core', 'Adjacent', 'Company-context only', 'Exclude'])
), graded AS (
  SELECT label AS truth, {{strip:agent_qc_final_label}} AS predicted
  FROM {{integration_levels}} JOIN reviewed_labels USING (job_id)
  WHERE truth IN (FROM known) AND predicted IN (FROM known)
), counts AS (
  SELECT name, count(*) FILTER (truth = name) AS support,
         count(*) FILTER (predicted = name) AS n_predicted,
         count(*) FILTER (truth = predicted) AS n_right
  FROM known LEFT JOIN graded ON name IN (truth, predicted) GROUP BY name
), scores AS (
  SELECT *, coalesce(n_right / nullif(n_predicted, 0), 0) AS p,
         coalesce(n_right / nullif(support, 0), 0) AS r,
         coalesce(2 * p * r / nullif(p + r, 0), 0) AS f, greatest(sum(support) OVER (), 1) AS total
  FROM counts
)
SELECT name AS row_name, p AS precision_score, r AS recall_score, f AS f1_score, support FROM scores
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM scores
UNION ALL SELECT 'weighted avg', sum(p * support / total), sum(r * support / total),
                 sum(f * support / total), sum(support)::BIGINT FROM scores
UNION ALL SELECT 'accuracy', sum(n_right / total), sum(n_right / total), sum(n_right / total),
                 sum(support)::BIGINT FROM scores
