-- Per model and run (copies once): scored rows, NULL scores, mean score, scores >= 0.5, time span.
WITH r AS (SELECT DISTINCT customerID, model, run_id, scored_at, churn_probability FROM risk_scores)
SELECT model, run_id, CAST(COUNT(*) AS BIGINT) AS scored,
       CAST(COUNT(*) FILTER (WHERE churn_probability IS NULL) AS BIGINT) AS null_scores,
       AVG(churn_probability) AS mean_probability,
       CAST(COUNT(*) FILTER (WHERE churn_probability >= 0.5) AS BIGINT) AS predicted_churners,
       MIN(scored_at) AS first_scored_at, MAX(scored_at) AS last_scored_at
FROM r GROUP BY model, run_id ORDER BY model, run_id
