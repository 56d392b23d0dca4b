SELECT * EXCLUDE (src, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY src, ID NULLS FIRST) AS rn FROM (
    SELECT *, 0 AS src FROM customer_master UNION ALL BY NAME SELECT *, 1 AS src FROM legacy_customer) u) t
WHERE rn = 1
