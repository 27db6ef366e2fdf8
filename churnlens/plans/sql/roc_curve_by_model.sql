-- Exact ROC points per model, collinear equal-step interior points dropped, from (0, 0).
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
), c AS (
  SELECT model, churn_probability AS s, SUM(label) AS pos, COUNT(*) - SUM(label) AS neg
  FROM scored GROUP BY model, churn_probability
), t AS (
  SELECT model, SUM(pos) AS P, SUM(neg) AS N FROM c GROUP BY model
), o AS (
  SELECT c.*,
         SUM(neg) OVER (PARTITION BY model ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS fp,
         SUM(pos) OVER (PARTITION BY model ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS tp,
         LEAD(neg) OVER (PARTITION BY model ORDER BY s DESC) AS nn,
         LEAD(pos) OVER (PARTITION BY model ORDER BY s DESC) AS np,
         ROW_NUMBER() OVER (PARTITION BY model ORDER BY s DESC) AS rn
  FROM c
), k AS (
  SELECT * FROM o WHERE rn = 1 OR nn IS NULL OR NOT (neg = nn AND pos = np)
)
SELECT model, 0 AS point, CAST(NULL AS DOUBLE) AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
FROM t WHERE P > 0 AND N > 0
UNION ALL
SELECT k.model, CAST(ROW_NUMBER() OVER (PARTITION BY k.model ORDER BY s DESC) AS INTEGER), s,
       fp / N, tp / P
FROM k JOIN t ON k.model = t.model WHERE P > 0 AND N > 0
