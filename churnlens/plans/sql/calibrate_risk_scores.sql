-- Isotonic regression of the churn label on the score, by its min-max form: the value at a score is the
-- greatest, over starts at or below it, of the least mean label of a stretch from there to an end at or above it.
WITH latest AS (
  SELECT DISTINCT r.customerID, r.model, r.churn_probability
  FROM risk_scores r
  JOIN (SELECT customerID, model, MAX(run_id) AS run_id FROM risk_scores GROUP BY customerID, model) m
    ON r.customerID = m.customerID AND r.model = m.model AND r.run_id = m.run_id
  WHERE r.churn_probability IS NOT NULL AND NOT isnan(r.churn_probability)
), lab AS (
  SELECT customerID, MAX(CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END) AS label
  FROM subscribers GROUP BY customerID
), levels AS (
  SELECT model, churn_probability, COUNT(*) AS subscribers, SUM(label) AS churned
  FROM latest JOIN lab USING (customerID) GROUP BY model, churn_probability
), sums AS (
  SELECT *, SUM(subscribers) OVER up AS n, SUM(churned) OVER up AS c
  FROM levels WINDOW up AS (PARTITION BY model ORDER BY churn_probability)
), stretches AS (
  SELECT a.model, a.churn_probability AS first_score, b.churn_probability AS score,
         MIN((b.c - a.c + a.churned) / CAST(b.n - a.n + a.subscribers AS DOUBLE)) OVER (
           PARTITION BY a.model, a.churn_probability ORDER BY b.churn_probability DESC) AS least
  FROM sums a JOIN sums b ON a.model = b.model AND a.churn_probability <= b.churn_probability
), fitted AS (
  SELECT model, score, MAX(least) AS calibrated_probability FROM stretches GROUP BY model, score
)
SELECT l.model, l.churn_probability, l.subscribers, l.churned / CAST(l.subscribers AS DOUBLE) AS churn_rate,
       f.calibrated_probability
FROM levels l JOIN fitted f ON l.model = f.model AND l.churn_probability = f.score
