SELECT * EXCLUDE (src, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ProductID ORDER BY src, ID NULLS FIRST) AS rn FROM (
    SELECT *, 0 AS src FROM product_master UNION ALL BY NAME SELECT *, 1 AS src FROM legacy_product) u) t
WHERE rn = 1
