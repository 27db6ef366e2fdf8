-- Months and revenue still to expect of each current subscriber, month by month along the retention curve.
WITH r AS (SELECT Contract, tenure, Churn FROM subscribers WHERE tenure >= 0 AND Churn IN ('Yes', 'No')),
m AS (SELECT Contract, tenure, COUNT(*) AS n, COUNT(*) FILTER (Churn = 'Yes') AS churned FROM r GROUP BY ALL),
a AS (SELECT m.Contract, m.tenure, m.churned,
             (SELECT SUM(o.n) FROM m o WHERE o.Contract IS NOT DISTINCT FROM m.Contract AND o.tenure >= m.tenure) AS at_risk
      FROM m),
c AS (SELECT Contract, tenure, CAST(at_risk AS BIGINT) AS at_risk, churned,
       (SELECT PRODUCT(1 - o.churned / o.at_risk) FROM a o
        WHERE o.Contract IS NOT DISTINCT FROM a.Contract AND o.tenure <= a.tenure) AS retained_share
FROM a),
months AS (SELECT c.Contract, c.tenure, COALESCE(SUM(
             (SELECT ARG_MAX(o.retained_share, o.tenure) FROM c o
              WHERE o.Contract IS NOT DISTINCT FROM c.Contract AND o.tenure <= t.t) / c.retained_share), 0) AS expected_months
           FROM c LEFT JOIN (SELECT UNNEST(RANGE(0, 200)) AS t) t
             ON t.t > c.tenure AND t.t <= (SELECT MAX(o.tenure) FROM c o WHERE o.Contract IS NOT DISTINCT FROM c.Contract)
           WHERE c.retained_share > 0 GROUP BY c.Contract, c.tenure)
SELECT s.customerID, s.Contract, s.tenure, b.MonthlyCharges, m.expected_months,
       CASE WHEN NOT isnan(b.MonthlyCharges) THEN b.MonthlyCharges * m.expected_months END AS expected_revenue
FROM subscribers s JOIN billing_accounts b ON s.customerID = b.customerID
JOIN months m ON m.Contract IS NOT DISTINCT FROM s.Contract AND m.tenure = s.tenure
WHERE s.Churn = 'No' AND s.tenure >= 0
