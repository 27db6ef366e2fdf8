-- The joined record plus the seven derived churn features.
WITH j AS (
  SELECT s.*, v.PhoneService, v.MultipleLines, v.InternetService, v.OnlineSecurity, v.OnlineBackup,
         v.DeviceProtection, v.TechSupport, v.StreamingTV, v.StreamingMovies,
         b.MonthlyCharges, b.TotalCharges
  FROM subscribers s
  JOIN service_lines v ON s.customerID = v.customerID
  JOIN billing_accounts b ON s.customerID = b.customerID
), f AS (
  SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, Contract, PaperlessBilling,
         PaymentMethod, Churn, PhoneService, MultipleLines, InternetService, OnlineSecurity,
         OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, MonthlyCharges,
         TotalCharges,
         CASE WHEN tenure < 0 THEN NULL WHEN tenure <= 12 THEN '0-1yr' WHEN tenure <= 24 THEN '1-2yr'
              WHEN tenure <= 48 THEN '2-4yr' WHEN tenure > 48 THEN '4yr+' END AS tenure_bucket,
         CAST(COALESCE(OnlineSecurity = 'Yes', false) AS INTEGER)
         + CAST(COALESCE(OnlineBackup = 'Yes', false) AS INTEGER)
         + CAST(COALESCE(DeviceProtection = 'Yes', false) AS INTEGER)
         + CAST(COALESCE(TechSupport = 'Yes', false) AS INTEGER)
         + CAST(COALESCE(StreamingTV = 'Yes', false) AS INTEGER)
         + CAST(COALESCE(StreamingMovies = 'Yes', false) AS INTEGER) AS num_services
  FROM j
)
SELECT *,
       CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END / (num_services + 1)
         AS avg_charge_per_service,
       CASE WHEN tenure > 0 AND TotalCharges IS NOT NULL AND NOT isnan(TotalCharges)
            THEN TotalCharges / tenure END AS charge_to_tenure_ratio,
       CASE WHEN Contract = 'Month-to-month' THEN 1 ELSE 0 END AS is_month_to_month,
       CASE WHEN InternetService = 'No' THEN 0 ELSE 1 END AS has_internet,
       CASE WHEN SeniorCitizen = 1 AND Partner = 'No' AND Dependents = 'No' THEN 1 ELSE 0 END
         AS senior_and_alone
FROM f
