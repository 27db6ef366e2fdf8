-- Subscriber rows beyond one per distinct key.
SELECT CAST(COUNT(*) - COUNT(DISTINCT customerID) AS BIGINT) AS violation_count FROM subscribers
