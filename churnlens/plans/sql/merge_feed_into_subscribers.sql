-- Subscribers with every key of the feed's latest state replaced by (or added as) that state.
WITH latest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customerID
                                 ORDER BY as_of DESC, received_at DESC, record_id DESC) AS rn
    FROM subscriber_feed
  ) WHERE rn = 1
)
SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, Contract, PaperlessBilling,
       PaymentMethod, Churn
FROM subscribers s WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.customerID = s.customerID)
UNION ALL
SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, Contract, PaperlessBilling,
       PaymentMethod, Churn
FROM latest
