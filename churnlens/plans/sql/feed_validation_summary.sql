-- Distinct records failing each validation rule, and those passing all.
WITH r AS (
  SELECT *,
    NOT COALESCE(regexp_full_match(customerID, '[0-9]{4}-[A-Z]{5}'), false) AS bad_key,
    (NOT COALESCE(gender IN ('Female', 'Male'), false)
      OR NOT COALESCE(Partner IN ('No', 'Yes'), false)
      OR NOT COALESCE(Dependents IN ('No', 'Yes'), false)
      OR NOT COALESCE(PhoneService IN ('No', 'Yes'), false)
      OR NOT COALESCE(MultipleLines IN ('No', 'No phone service', 'Yes'), false)
      OR NOT COALESCE(InternetService IN ('DSL', 'Fiber optic', 'No'), false)
      OR NOT COALESCE(OnlineSecurity IN ('No', 'No internet service', 'Yes'), false)
      OR NOT COALESCE(OnlineBackup IN ('No', 'No internet service', 'Yes'), false)
      OR NOT COALESCE(DeviceProtection IN ('No', 'No internet service', 'Yes'), false)
      OR NOT COALESCE(TechSupport IN ('No', 'No internet service', 'Yes'), false)
      OR NOT COALESCE(StreamingTV IN ('No', 'No internet service', 'Yes'), false)
      OR NOT COALESCE(StreamingMovies IN ('No', 'No internet service', 'Yes'), false)
      OR NOT COALESCE(Contract IN ('Month-to-month', 'One year', 'Two year'), false)
      OR NOT COALESCE(PaperlessBilling IN ('No', 'Yes'), false)
      OR NOT COALESCE(PaymentMethod IN ('Bank transfer (automatic)', 'Credit card (automatic)', 'Electronic check', 'Mailed check'), false)
      OR NOT COALESCE(Churn IN ('No', 'Yes'), false)) AS bad_category,
    (NOT COALESCE(SeniorCitizen IN (0, 1), false)
      OR NOT COALESCE(tenure BETWEEN 0 AND 72, false)
      OR NOT COALESCE(NOT isnan(MonthlyCharges) AND MonthlyCharges > 0, false)) AS bad_number,
    COALESCE(tenure BETWEEN 0 AND 72 AND NOT COALESCE(
      CASE WHEN tenure = 0 THEN trim(TotalCharges) = ''
           ELSE regexp_full_match(trim(TotalCharges), '[0-9]+(\.[0-9]+)?') END, false), false) AS bad_total
  FROM (SELECT DISTINCT * FROM subscriber_feed)
)
SELECT rule, records FROM (
  SELECT 0 AS i, 'bad_key' AS rule, CAST(COUNT(*) FILTER (WHERE bad_key) AS BIGINT) AS records FROM r
  UNION ALL SELECT 1, 'bad_category', CAST(COUNT(*) FILTER (WHERE bad_category) AS BIGINT) FROM r
  UNION ALL SELECT 2, 'bad_number', CAST(COUNT(*) FILTER (WHERE bad_number) AS BIGINT) FROM r
  UNION ALL SELECT 3, 'bad_total', CAST(COUNT(*) FILTER (WHERE bad_total) AS BIGINT) FROM r
  UNION ALL SELECT 4, 'passed',
    CAST(COUNT(*) FILTER (WHERE NOT (bad_key OR bad_category OR bad_number OR bad_total)) AS BIGINT) FROM r
) ORDER BY i
