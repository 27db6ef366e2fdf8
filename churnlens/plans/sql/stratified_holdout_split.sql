-- Exact 80/20 split: per-class quotas by largest remainder, rows ordered by md5('42:' || key).
WITH j AS (
  SELECT s.*, v.PhoneService, v.MultipleLines, v.InternetService, v.OnlineSecurity, v.OnlineBackup,
         v.DeviceProtection, v.TechSupport, v.StreamingTV, v.StreamingMovies,
         b.MonthlyCharges, b.TotalCharges
  FROM subscribers s
  JOIN service_lines v ON s.customerID = v.customerID
  JOIN billing_accounts b ON s.customerID = b.customerID
), d AS (
  SELECT customerID, CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS label FROM j
), n AS (
  SELECT COUNT(*) AS n, CAST(CEIL(0.2 * COUNT(*)) AS BIGINT) AS nt FROM d
), c AS (
  SELECT label, COUNT(*) AS k FROM d GROUP BY label
), q0 AS (
  SELECT label, k, (nt * k) // n AS base, (nt * k) % n AS rem, nt FROM c, n
), q AS (
  SELECT label,
         base + CASE WHEN ROW_NUMBER() OVER (ORDER BY rem DESC, label DESC)
                          <= MIN(nt) OVER () - SUM(base) OVER () THEN 1 ELSE 0 END AS quota
  FROM q0
), r AS (
  SELECT customerID, label,
         ROW_NUMBER() OVER (PARTITION BY label ORDER BY md5('42:' || customerID), customerID) AS pos
  FROM d
)
SELECT r.customerID, CAST(r.label AS INTEGER) AS label, r.pos <= q.quota AS is_test
FROM r JOIN q ON r.label = q.label
