-- Mean probability against the churn rate per model.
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
)
SELECT model, CAST(COUNT(*) AS BIGINT) AS rows, AVG(churn_probability) AS mean_probability,
       AVG(label) AS churn_rate, AVG(churn_probability) - AVG(label) AS gap
FROM scored GROUP BY model
