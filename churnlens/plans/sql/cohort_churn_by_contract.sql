-- Churn rate per (tenure cohort, Contract).
WITH c AS (
  SELECT CASE WHEN tenure <= 12 THEN '0-12 months' WHEN tenure <= 24 THEN '13-24 months'
              WHEN tenure <= 48 THEN '25-48 months' ELSE '49+ months' END AS tenure_cohort,
         Contract, Churn
  FROM subscribers
), g AS (
  SELECT tenure_cohort, Contract, COUNT(*) AS total_customers,
         COUNT(*) FILTER (WHERE Churn = 'Yes') AS churned
  FROM c GROUP BY tenure_cohort, Contract
)
SELECT tenure_cohort, Contract, CAST(total_customers AS BIGINT) AS total_customers,
       CAST(churned AS BIGINT) AS churned,
       ((2000 * churned + total_customers) // (2 * total_customers)) / 10.0 AS churn_rate_pct
FROM g
