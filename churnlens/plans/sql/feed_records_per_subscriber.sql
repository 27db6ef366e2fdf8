-- Distinct records, deliveries and event-time span per key.
SELECT customerID, CAST(COUNT(DISTINCT record_id) AS BIGINT) AS records, CAST(COUNT(*) AS BIGINT) AS deliveries,
       MIN(as_of) AS first_as_of, MAX(as_of) AS last_as_of
FROM subscriber_feed GROUP BY customerID
