-- Dashboard figures inside tenure buckets 0-1yr and 1-2yr, Fiber optic and Electronic check.
WITH latest AS (
  SELECT DISTINCT r.customerID, r.model, r.run_id, r.scored_at, r.churn_probability
  FROM risk_scores r
  JOIN (SELECT customerID, model, MAX(run_id) AS run_id FROM risk_scores GROUP BY customerID, model) m
    ON r.customerID = m.customerID AND r.model = m.model AND r.run_id = m.run_id
), lab AS (
  SELECT customerID, MAX(CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END) AS label
  FROM subscribers GROUP BY customerID
), scored AS (
  SELECT l.customerID, l.model, l.run_id, l.scored_at, l.churn_probability, lab.label,
         CASE WHEN l.churn_probability > 0.5 THEN 1 ELSE 0 END AS prediction
  FROM latest l JOIN lab ON l.customerID = lab.customerID
  WHERE l.churn_probability IS NOT NULL
), d AS (
  SELECT customerID, churn_probability, churn_probability >= 0.5 AS predicted
  FROM scored WHERE model = 'logistic_regression'
), j AS (
  SELECT d.churn_probability, d.predicted
  FROM d JOIN subscribers s ON d.customerID = s.customerID
  JOIN service_lines v ON d.customerID = v.customerID
  WHERE s.tenure BETWEEN 0 AND 24 AND v.InternetService IN ('Fiber optic')
    AND s.PaymentMethod IN ('Electronic check')
)
SELECT CAST(COUNT(*) AS BIGINT) AS rows, AVG(churn_probability) AS avg_churn_probability,
       CAST(COUNT(*) FILTER (WHERE predicted) AS BIGINT) AS predicted_churners
FROM j
