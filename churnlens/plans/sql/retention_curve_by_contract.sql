-- Kaplan-Meier estimate of the share retained after each tenure month, per contract.
WITH r AS (SELECT Contract, tenure, Churn FROM subscribers WHERE tenure >= 0 AND Churn IN ('Yes', 'No')),
m AS (SELECT Contract, tenure, COUNT(*) AS n, COUNT(*) FILTER (Churn = 'Yes') AS churned FROM r GROUP BY ALL),
a AS (SELECT m.Contract, m.tenure, m.churned,
             (SELECT SUM(o.n) FROM m o WHERE o.Contract IS NOT DISTINCT FROM m.Contract AND o.tenure >= m.tenure) AS at_risk
      FROM m)
SELECT Contract, tenure, CAST(at_risk AS BIGINT) AS at_risk, churned,
       (SELECT PRODUCT(1 - o.churned / o.at_risk) FROM a o
        WHERE o.Contract IS NOT DISTINCT FROM a.Contract AND o.tenure <= a.tenure) AS retained_share
FROM a
