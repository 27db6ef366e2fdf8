-- Per UTC arrival date: distinct records, those over 24 hours late, and the largest lag in seconds.
WITH d AS (SELECT DISTINCT record_id, as_of, received_at FROM subscriber_feed)
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS received_date, CAST(COUNT(*) AS BIGINT) AS records,
       CAST(COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(as_of) > 86400000000) AS BIGINT) AS late_records,
       MAX(epoch_us(received_at) - epoch_us(as_of)) / 1e6 AS max_lag_seconds
FROM d GROUP BY 1 ORDER BY 1
