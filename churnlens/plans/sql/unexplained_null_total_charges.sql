-- Joined billing rows with missing (NULL or NaN) lifetime charges although tenure > 0.
SELECT CAST(COUNT(*) AS BIGINT) AS violation_count
FROM billing_accounts b JOIN subscribers s ON b.customerID = s.customerID
WHERE (b.TotalCharges IS NULL OR isnan(b.TotalCharges)) AND s.tenure > 0
