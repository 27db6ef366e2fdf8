-- Subscriber rows whose key has no billing row.
SELECT CAST(COUNT(*) AS BIGINT) AS violation_count
FROM subscribers s
WHERE NOT EXISTS (SELECT 1 FROM billing_accounts b WHERE b.customerID = s.customerID)
