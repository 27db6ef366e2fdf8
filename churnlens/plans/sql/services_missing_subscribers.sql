-- Subscriber rows whose key has no service row.
SELECT CAST(COUNT(*) AS BIGINT) AS violation_count
FROM subscribers s
WHERE NOT EXISTS (SELECT 1 FROM service_lines v WHERE v.customerID = s.customerID)
