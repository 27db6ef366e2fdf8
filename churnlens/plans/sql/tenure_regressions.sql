-- Records whose tenure is below the previous distinct record of the same key.
WITH d AS (SELECT DISTINCT customerID, as_of, received_at, record_id, tenure FROM subscriber_feed),
p AS (
  SELECT customerID, record_id, tenure,
         LAG(record_id) OVER w AS previous_record_id, LAG(tenure) OVER w AS previous_tenure
  FROM d WINDOW w AS (PARTITION BY customerID ORDER BY as_of, received_at, record_id)
)
SELECT * FROM p WHERE tenure IS NOT NULL AND previous_tenure IS NOT NULL AND tenure < previous_tenure
