-- Per UTC month of as_of: keys with a record, keys whose last record that month churned, rate (1 dp).
WITH m AS (
  SELECT customerID, Churn, as_of, received_at, record_id,
         CAST(date_trunc('month', CAST(as_of AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month
  FROM subscriber_feed
), last AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customerID, month
                                 ORDER BY as_of DESC, received_at DESC, record_id DESC) AS rn
    FROM m
  ) WHERE rn = 1
), g AS (
  SELECT month, COUNT(*) AS subscribers, COUNT(*) FILTER (WHERE Churn = 'Yes') AS churned
  FROM last GROUP BY month
)
SELECT month, CAST(subscribers AS BIGINT) AS subscribers, CAST(churned AS BIGINT) AS churned,
       ((2000 * churned + subscribers) // (2 * subscribers)) / 10.0 AS churn_rate_pct
FROM g ORDER BY month
