-- Keys whose stored values differ from the feed's latest state, per table and attribute.
WITH latest AS (
SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn, as_of, received_at, source_file, record_id FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customerID
                               ORDER BY as_of DESC, received_at DESC, record_id DESC) AS rn
  FROM subscriber_feed
) WHERE rn = 1
),
f AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                     THEN CAST(TRIM(TotalCharges) AS DOUBLE) END AS total FROM latest),
pairs AS (
  SELECT 'subscribers' AS table_name, 'gender' AS attribute, f.customerID AS f, s.customerID AS s, f.gender IS DISTINCT FROM s.gender AS differs FROM f FULL JOIN subscribers s ON f.customerID = s.customerID
  UNION ALL SELECT 'subscribers' AS table_name, 'SeniorCitizen' AS attribute, f.customerID AS f, s.customerID AS s, f.SeniorCitizen IS DISTINCT FROM s.SeniorCitizen AS differs FROM f FULL JOIN subscribers s ON f.customerID = s.customerID
  UNION ALL SELECT 'subscribers' AS table_name, 'Partner' AS attribute, f.customerID AS f, s.customerID AS s, f.Partner IS DISTINCT FROM s.Partner AS differs FROM f FULL JOIN subscribers s ON f.customerID = s.customerID
  UNION ALL SELECT 'subscribers' AS table_name, 'Dependents' AS attribute, f.customerID AS f, s.customerID AS s, f.Dependents IS DISTINCT FROM s.Dependents AS differs FROM f FULL JOIN subscribers s ON f.customerID = s.customerID
  UNION ALL SELECT 'subscribers' AS table_name, 'tenure' AS attribute, f.customerID AS f, s.customerID AS s, f.tenure IS DISTINCT FROM s.tenure AS differs FROM f FULL JOIN subscribers s ON f.customerID = s.customerID
  UNION ALL SELECT 'subscribers' AS table_name, 'Contract' AS attribute, f.customerID AS f, s.customerID AS s, f.Contract IS DISTINCT FROM s.Contract AS differs FROM f FULL JOIN subscribers s ON f.customerID = s.customerID
  UNION ALL SELECT 'subscribers' AS table_name, 'PaperlessBilling' AS attribute, f.customerID AS f, s.customerID AS s, f.PaperlessBilling IS DISTINCT FROM s.PaperlessBilling AS differs FROM f FULL JOIN subscribers s ON f.customerID = s.customerID
  UNION ALL SELECT 'subscribers' AS table_name, 'PaymentMethod' AS attribute, f.customerID AS f, s.customerID AS s, f.PaymentMethod IS DISTINCT FROM s.PaymentMethod AS differs FROM f FULL JOIN subscribers s ON f.customerID = s.customerID
  UNION ALL SELECT 'subscribers' AS table_name, 'Churn' AS attribute, f.customerID AS f, s.customerID AS s, f.Churn IS DISTINCT FROM s.Churn AS differs FROM f FULL JOIN subscribers s ON f.customerID = s.customerID
  UNION ALL SELECT 'service_lines' AS table_name, 'PhoneService' AS attribute, f.customerID AS f, s.customerID AS s, f.PhoneService IS DISTINCT FROM s.PhoneService AS differs FROM f FULL JOIN service_lines s ON f.customerID = s.customerID
  UNION ALL SELECT 'service_lines' AS table_name, 'MultipleLines' AS attribute, f.customerID AS f, s.customerID AS s, f.MultipleLines IS DISTINCT FROM s.MultipleLines AS differs FROM f FULL JOIN service_lines s ON f.customerID = s.customerID
  UNION ALL SELECT 'service_lines' AS table_name, 'InternetService' AS attribute, f.customerID AS f, s.customerID AS s, f.InternetService IS DISTINCT FROM s.InternetService AS differs FROM f FULL JOIN service_lines s ON f.customerID = s.customerID
  UNION ALL SELECT 'service_lines' AS table_name, 'OnlineSecurity' AS attribute, f.customerID AS f, s.customerID AS s, f.OnlineSecurity IS DISTINCT FROM s.OnlineSecurity AS differs FROM f FULL JOIN service_lines s ON f.customerID = s.customerID
  UNION ALL SELECT 'service_lines' AS table_name, 'OnlineBackup' AS attribute, f.customerID AS f, s.customerID AS s, f.OnlineBackup IS DISTINCT FROM s.OnlineBackup AS differs FROM f FULL JOIN service_lines s ON f.customerID = s.customerID
  UNION ALL SELECT 'service_lines' AS table_name, 'DeviceProtection' AS attribute, f.customerID AS f, s.customerID AS s, f.DeviceProtection IS DISTINCT FROM s.DeviceProtection AS differs FROM f FULL JOIN service_lines s ON f.customerID = s.customerID
  UNION ALL SELECT 'service_lines' AS table_name, 'TechSupport' AS attribute, f.customerID AS f, s.customerID AS s, f.TechSupport IS DISTINCT FROM s.TechSupport AS differs FROM f FULL JOIN service_lines s ON f.customerID = s.customerID
  UNION ALL SELECT 'service_lines' AS table_name, 'StreamingTV' AS attribute, f.customerID AS f, s.customerID AS s, f.StreamingTV IS DISTINCT FROM s.StreamingTV AS differs FROM f FULL JOIN service_lines s ON f.customerID = s.customerID
  UNION ALL SELECT 'service_lines' AS table_name, 'StreamingMovies' AS attribute, f.customerID AS f, s.customerID AS s, f.StreamingMovies IS DISTINCT FROM s.StreamingMovies AS differs FROM f FULL JOIN service_lines s ON f.customerID = s.customerID
  UNION ALL SELECT 'billing_accounts' AS table_name, 'MonthlyCharges' AS attribute, f.customerID AS f, s.customerID AS s, NULLIF(f.MonthlyCharges, 'NaN'::DOUBLE) IS DISTINCT FROM NULLIF(s.MonthlyCharges, 'NaN'::DOUBLE) AS differs FROM f FULL JOIN billing_accounts s ON f.customerID = s.customerID
  UNION ALL SELECT 'billing_accounts' AS table_name, 'TotalCharges' AS attribute, f.customerID AS f, s.customerID AS s, NULLIF(f.total, 'NaN'::DOUBLE) IS DISTINCT FROM NULLIF(s.TotalCharges, 'NaN'::DOUBLE) AS differs FROM f FULL JOIN billing_accounts s ON f.customerID = s.customerID
)
SELECT table_name, attribute, COUNT(DISTINCT f) FILTER (s IS NOT NULL) AS keys_compared,
       COUNT(DISTINCT f) FILTER (s IS NOT NULL AND differs) AS keys_differing,
       COUNT(DISTINCT f) FILTER (s IS NULL) AS keys_missing, COUNT(DISTINCT s) FILTER (f IS NULL) AS keys_unknown
FROM pairs GROUP BY table_name, attribute
