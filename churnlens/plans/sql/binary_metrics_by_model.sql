-- Accuracy, precision, recall, F1 and exact ROC AUC per model.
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
), a AS (
  SELECT model, SUM(pos) AS P, SUM(neg) AS N,
         SUM(neg * (COALESCE(above, 0) + pos / 2.0)) AS area
  FROM (SELECT *, SUM(pos) OVER (PARTITION BY model ORDER BY s DESC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS above FROM c)
  GROUP BY model
), auc AS (
  SELECT model, CAST(P AS BIGINT) AS positives, CAST(N AS BIGINT) AS negatives,
         CASE WHEN P > 0 AND N > 0 THEN area / (P * N) END AS roc_auc FROM a
), cm AS (
  SELECT model,
         COUNT(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         COUNT(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         COUNT(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         COUNT(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         COUNT(*) AS n
  FROM scored GROUP BY model
), m AS (
  SELECT model, n, (tp + tn) / n AS accuracy,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
         CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
  FROM cm
)
SELECT m.model, accuracy, precision, recall, f1, roc_auc FROM m JOIN auc ON m.model = auc.model
