-- Revenue of predicted churners' joined rows per payment method.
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
), g AS (
  SELECT s.PaymentMethod, COUNT(*) AS n, SUM(TRY_CAST(b.MonthlyCharges AS DECIMAL(38, 10))) AS revenue
  FROM d JOIN subscribers s ON d.customerID = s.customerID
  JOIN billing_accounts b ON d.customerID = b.customerID
  WHERE d.predicted
  GROUP BY s.PaymentMethod
)
SELECT PaymentMethod, CAST(n AS BIGINT) AS predicted_churners,
       CAST(ROUND(revenue, 2) AS DOUBLE) AS monthly_revenue_at_risk,
       CAST(ROUND(revenue * 12, 2) AS DOUBLE) AS annualized_revenue_at_risk
FROM g ORDER BY monthly_revenue_at_risk DESC NULLS LAST
