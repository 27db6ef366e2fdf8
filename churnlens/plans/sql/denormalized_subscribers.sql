-- The flat record: customer, service and billing columns joined on the exact key.
SELECT s.customerID, s.gender, s.SeniorCitizen, s.Partner, s.Dependents, s.tenure, s.Contract,
       s.PaperlessBilling, s.PaymentMethod, s.Churn, v.PhoneService, v.MultipleLines,
       v.InternetService, v.OnlineSecurity, v.OnlineBackup, v.DeviceProtection, v.TechSupport,
       v.StreamingTV, v.StreamingMovies, b.MonthlyCharges, b.TotalCharges
FROM subscribers s
JOIN service_lines v ON s.customerID = v.customerID
JOIN billing_accounts b ON s.customerID = b.customerID
