-- Latest state among records that happened and arrived by 2026-04-01 00:00 UTC.
SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn, as_of, received_at, source_file, record_id FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customerID
                               ORDER BY as_of DESC, received_at DESC, record_id DESC) AS rn
  FROM subscriber_feed
  WHERE as_of <= TIMESTAMPTZ '2026-04-01 00:00:00+00' AND received_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
) WHERE rn = 1
