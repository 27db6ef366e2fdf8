-- One row per distinct record with its validity interval within the key.
WITH d AS (SELECT DISTINCT * FROM subscriber_feed)
SELECT customerID, record_id, as_of AS valid_from,
       LEAD(as_of) OVER w AS valid_to, LEAD(as_of) OVER w IS NULL AS is_current,
       gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines,
       InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV,
       StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn
FROM d WINDOW w AS (PARTITION BY customerID ORDER BY as_of, received_at, record_id)
