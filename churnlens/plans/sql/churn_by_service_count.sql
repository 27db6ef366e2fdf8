-- Churn rate and mean monthly charge by number of add-ons exactly 'Yes'.
WITH j AS (
  SELECT s.Churn, b.MonthlyCharges,
         CAST(COALESCE(v.OnlineSecurity = 'Yes', false) AS INTEGER)
         + CAST(COALESCE(v.OnlineBackup = 'Yes', false) AS INTEGER)
         + CAST(COALESCE(v.DeviceProtection = 'Yes', false) AS INTEGER)
         + CAST(COALESCE(v.TechSupport = 'Yes', false) AS INTEGER)
         + CAST(COALESCE(v.StreamingTV = 'Yes', false) AS INTEGER)
         + CAST(COALESCE(v.StreamingMovies = 'Yes', false) AS INTEGER) AS num_services
  FROM subscribers s
  JOIN service_lines v ON s.customerID = v.customerID
  JOIN billing_accounts b ON s.customerID = b.customerID
), g AS (
  SELECT num_services, COUNT(*) AS total_customers, COUNT(*) FILTER (WHERE Churn = 'Yes') AS churned,
         AVG(MonthlyCharges) AS avg_monthly_charges
  FROM j GROUP BY num_services
)
SELECT CAST(num_services AS INTEGER) AS num_services, CAST(total_customers AS BIGINT) AS total_customers,
       CAST(churned AS BIGINT) AS churned,
       ((2000 * churned + total_customers) // (2 * total_customers)) / 10.0 AS churn_rate_pct,
       avg_monthly_charges
FROM g ORDER BY num_services
