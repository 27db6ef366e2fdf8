-- Keys with at least two distinct versions of the ten subscriber columns.
WITH v AS (
  SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, Contract,
         PaperlessBilling, PaymentMethod, Churn, COUNT(*) AS n
  FROM subscribers
  GROUP BY ALL
)
SELECT customerID, CAST(SUM(n) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS versions
FROM v GROUP BY customerID HAVING COUNT(*) >= 2
