-- Service and billing rows whose key matches no subscriber exactly.
SELECT child_table, orphan_rows, orphan_keys FROM (
  SELECT 0 AS i, 'service_lines' AS child_table, CAST(COUNT(*) AS BIGINT) AS orphan_rows,
         CAST(COUNT(DISTINCT customerID) AS BIGINT) AS orphan_keys
  FROM service_lines v WHERE NOT EXISTS (SELECT 1 FROM subscribers s WHERE s.customerID = v.customerID)
  UNION ALL
  SELECT 1, 'billing_accounts', CAST(COUNT(*) AS BIGINT), CAST(COUNT(DISTINCT customerID) AS BIGINT)
  FROM billing_accounts b WHERE NOT EXISTS (SELECT 1 FROM subscribers s WHERE s.customerID = b.customerID)
) ORDER BY i
