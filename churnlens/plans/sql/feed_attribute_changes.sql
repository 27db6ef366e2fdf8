-- Per attribute: consecutive distinct-record pairs of a key with a changed value, pairs, keys.
WITH d AS (SELECT DISTINCT * FROM subscriber_feed), p AS (
  SELECT *, ROW_NUMBER() OVER w AS rn,
         LAG(gender) OVER w AS prev_gender,
         LAG(SeniorCitizen) OVER w AS prev_SeniorCitizen,
         LAG(Partner) OVER w AS prev_Partner,
         LAG(Dependents) OVER w AS prev_Dependents,
         LAG(tenure) OVER w AS prev_tenure,
         LAG(PhoneService) OVER w AS prev_PhoneService,
         LAG(MultipleLines) OVER w AS prev_MultipleLines,
         LAG(InternetService) OVER w AS prev_InternetService,
         LAG(OnlineSecurity) OVER w AS prev_OnlineSecurity,
         LAG(OnlineBackup) OVER w AS prev_OnlineBackup,
         LAG(DeviceProtection) OVER w AS prev_DeviceProtection,
         LAG(TechSupport) OVER w AS prev_TechSupport,
         LAG(StreamingTV) OVER w AS prev_StreamingTV,
         LAG(StreamingMovies) OVER w AS prev_StreamingMovies,
         LAG(Contract) OVER w AS prev_Contract,
         LAG(PaperlessBilling) OVER w AS prev_PaperlessBilling,
         LAG(PaymentMethod) OVER w AS prev_PaymentMethod,
         LAG(MonthlyCharges) OVER w AS prev_MonthlyCharges,
         LAG(TotalCharges) OVER w AS prev_TotalCharges,
         LAG(Churn) OVER w AS prev_Churn
  FROM d WINDOW w AS (PARTITION BY customerID ORDER BY as_of, received_at, record_id)
), q AS (SELECT * FROM p WHERE rn > 1), l AS (
  SELECT 'gender' AS attribute, customerID, gender IS DISTINCT FROM prev_gender AS changed FROM q
  UNION ALL SELECT 'SeniorCitizen' AS attribute, customerID, SeniorCitizen IS DISTINCT FROM prev_SeniorCitizen AS changed FROM q
  UNION ALL SELECT 'Partner' AS attribute, customerID, Partner IS DISTINCT FROM prev_Partner AS changed FROM q
  UNION ALL SELECT 'Dependents' AS attribute, customerID, Dependents IS DISTINCT FROM prev_Dependents AS changed FROM q
  UNION ALL SELECT 'tenure' AS attribute, customerID, tenure IS DISTINCT FROM prev_tenure AS changed FROM q
  UNION ALL SELECT 'PhoneService' AS attribute, customerID, PhoneService IS DISTINCT FROM prev_PhoneService AS changed FROM q
  UNION ALL SELECT 'MultipleLines' AS attribute, customerID, MultipleLines IS DISTINCT FROM prev_MultipleLines AS changed FROM q
  UNION ALL SELECT 'InternetService' AS attribute, customerID, InternetService IS DISTINCT FROM prev_InternetService AS changed FROM q
  UNION ALL SELECT 'OnlineSecurity' AS attribute, customerID, OnlineSecurity IS DISTINCT FROM prev_OnlineSecurity AS changed FROM q
  UNION ALL SELECT 'OnlineBackup' AS attribute, customerID, OnlineBackup IS DISTINCT FROM prev_OnlineBackup AS changed FROM q
  UNION ALL SELECT 'DeviceProtection' AS attribute, customerID, DeviceProtection IS DISTINCT FROM prev_DeviceProtection AS changed FROM q
  UNION ALL SELECT 'TechSupport' AS attribute, customerID, TechSupport IS DISTINCT FROM prev_TechSupport AS changed FROM q
  UNION ALL SELECT 'StreamingTV' AS attribute, customerID, StreamingTV IS DISTINCT FROM prev_StreamingTV AS changed FROM q
  UNION ALL SELECT 'StreamingMovies' AS attribute, customerID, StreamingMovies IS DISTINCT FROM prev_StreamingMovies AS changed FROM q
  UNION ALL SELECT 'Contract' AS attribute, customerID, Contract IS DISTINCT FROM prev_Contract AS changed FROM q
  UNION ALL SELECT 'PaperlessBilling' AS attribute, customerID, PaperlessBilling IS DISTINCT FROM prev_PaperlessBilling AS changed FROM q
  UNION ALL SELECT 'PaymentMethod' AS attribute, customerID, PaymentMethod IS DISTINCT FROM prev_PaymentMethod AS changed FROM q
  UNION ALL SELECT 'MonthlyCharges' AS attribute, customerID, MonthlyCharges IS DISTINCT FROM prev_MonthlyCharges AS changed FROM q
  UNION ALL SELECT 'TotalCharges' AS attribute, customerID, TotalCharges IS DISTINCT FROM prev_TotalCharges AS changed FROM q
  UNION ALL SELECT 'Churn' AS attribute, customerID, Churn IS DISTINCT FROM prev_Churn AS changed FROM q
)
SELECT attribute, CAST(COUNT(*) FILTER (WHERE changed) AS BIGINT) AS changes, CAST(COUNT(*) AS BIGINT) AS pairs,
       CAST(COUNT(DISTINCT CASE WHEN changed THEN customerID END) AS BIGINT) AS subscribers
FROM l GROUP BY attribute ORDER BY changes DESC, attribute
