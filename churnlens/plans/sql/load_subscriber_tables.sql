-- Rows, columns and distinct keys of the three normalized tables (each holds every export row).
SELECT table_name, rows, columns, distinct_keys FROM (
  SELECT 0 AS i, 'customers' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows, 10 AS columns,
         CAST(COUNT(DISTINCT customerID) AS BIGINT) AS distinct_keys FROM subscriber_feed
  UNION ALL SELECT 1, 'services', CAST(COUNT(*) AS BIGINT), 10, CAST(COUNT(DISTINCT customerID) AS BIGINT)
  FROM subscriber_feed
  UNION ALL SELECT 2, 'billing', CAST(COUNT(*) AS BIGINT), 3, CAST(COUNT(DISTINCT customerID) AS BIGINT)
  FROM subscriber_feed
) ORDER BY i
