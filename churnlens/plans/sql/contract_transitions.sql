-- Contract changes between consecutive distinct records of a key.
WITH d AS (SELECT DISTINCT customerID, as_of, received_at, record_id, Contract FROM subscriber_feed),
p AS (
  SELECT customerID, Contract,
         LAG(Contract) OVER (PARTITION BY customerID ORDER BY as_of, received_at, record_id) AS prev
  FROM d
)
SELECT prev AS from_contract, Contract AS to_contract, CAST(COUNT(*) AS BIGINT) AS transitions,
       CAST(COUNT(DISTINCT customerID) AS BIGINT) AS subscribers
FROM p WHERE prev IS NOT NULL AND Contract IS NOT NULL AND prev <> Contract
GROUP BY 1, 2
