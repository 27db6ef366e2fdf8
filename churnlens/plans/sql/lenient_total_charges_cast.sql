-- TotalCharges text parsed leniently: trimmed sign, digits, fraction and exponent, else NULL.
WITH d AS (SELECT DISTINCT record_id, TotalCharges FROM subscriber_feed),
t AS (SELECT record_id, TotalCharges, regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g') AS s FROM d)
SELECT record_id, TotalCharges,
       CASE WHEN regexp_full_match(s, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(s AS DOUBLE) END
         AS total_charges
FROM t
