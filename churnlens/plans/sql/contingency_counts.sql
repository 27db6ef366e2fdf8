-- Level-by-churn counts of joined rows per categorical attribute, full grid with zeros.
WITH j AS (
  SELECT s.*, v.PhoneService, v.MultipleLines, v.InternetService, v.OnlineSecurity, v.OnlineBackup,
         v.DeviceProtection, v.TechSupport, v.StreamingTV, v.StreamingMovies,
         b.MonthlyCharges, b.TotalCharges
  FROM subscribers s
  JOIN service_lines v ON s.customerID = v.customerID
  JOIN billing_accounts b ON s.customerID = b.customerID
), u AS (
  SELECT 'gender' AS feature, CAST(gender AS VARCHAR) AS level, Churn AS target FROM j
  UNION ALL SELECT 'SeniorCitizen' AS feature, CAST(SeniorCitizen AS VARCHAR) AS level, Churn AS target FROM j
  UNION ALL SELECT 'Partner' AS feature, CAST(Partner AS VARCHAR) AS level, Churn AS target FROM j
  UNION ALL SELECT 'Dependents' AS feature, CAST(Dependents AS VARCHAR) AS level, Churn AS target FROM j
  UNION ALL SELECT 'PhoneService' AS feature, CAST(PhoneService AS VARCHAR) AS level, Churn AS target FROM j
  UNION ALL SELECT 'MultipleLines' AS feature, CAST(MultipleLines AS VARCHAR) AS level, Churn AS target FROM j
  UNION ALL SELECT 'InternetService' AS feature, CAST(InternetService AS VARCHAR) AS level, Churn AS target FROM j
  UNION ALL SELECT 'OnlineSecurity' AS feature, CAST(OnlineSecurity AS VARCHAR) AS level, Churn AS target FROM j
  UNION ALL SELECT 'OnlineBackup' AS feature, CAST(OnlineBackup AS VARCHAR) AS level, Churn AS target FROM j
  UNION ALL SELECT 'DeviceProtection' AS feature, CAST(DeviceProtection AS VARCHAR) AS level, Churn AS target FROM j
  UNION ALL SELECT 'TechSupport' AS feature, CAST(TechSupport AS VARCHAR) AS level, Churn AS target FROM j
  UNION ALL SELECT 'StreamingTV' AS feature, CAST(StreamingTV AS VARCHAR) AS level, Churn AS target FROM j
  UNION ALL SELECT 'StreamingMovies' AS feature, CAST(StreamingMovies AS VARCHAR) AS level, Churn AS target FROM j
  UNION ALL SELECT 'Contract' AS feature, CAST(Contract AS VARCHAR) AS level, Churn AS target FROM j
  UNION ALL SELECT 'PaperlessBilling' AS feature, CAST(PaperlessBilling AS VARCHAR) AS level, Churn AS target FROM j
  UNION ALL SELECT 'PaymentMethod' AS feature, CAST(PaymentMethod AS VARCHAR) AS level, Churn AS target FROM j
), o AS (
  SELECT feature, level, target, COUNT(*) AS n FROM u
  WHERE level IS NOT NULL AND target IS NOT NULL GROUP BY feature, level, target
), l AS (SELECT DISTINCT feature, level FROM o), t AS (SELECT DISTINCT feature, target FROM o)
SELECT l.feature, l.level, t.target, CAST(COALESCE(o.n, 0) AS BIGINT) AS n
FROM l JOIN t ON l.feature = t.feature
LEFT JOIN o ON o.feature = l.feature AND o.level = l.level AND o.target = t.target
