SELECT 'Orders' AS TableName, (SELECT COUNT(*) FROM order_header) AS PrimaryRows, (SELECT COUNT(*) FROM legacy_order_header) AS SecondaryRows,
       (SELECT COUNT(*) FROM headers) AS RowsKept, CAST(0 AS BIGINT) AS DuplicatesRemoved
UNION ALL
SELECT 'OrderDetails', (SELECT COUNT(*) FROM order_detail), (SELECT COUNT(*) FROM legacy_order_detail), (SELECT COUNT(*) FROM lines),
       (SELECT COUNT(*) FROM order_detail) + (SELECT COUNT(*) FROM legacy_order_detail) - (SELECT COUNT(*) FROM lines)
UNION ALL
SELECT 'Customers', (SELECT COUNT(*) FROM customer_master), (SELECT COUNT(*) FROM legacy_customer), (SELECT COUNT(*) FROM dim_customers),
       (SELECT COUNT(*) FROM customer_master) + (SELECT COUNT(*) FROM legacy_customer) - (SELECT COUNT(*) FROM dim_customers)
UNION ALL
SELECT 'Products', (SELECT COUNT(*) FROM product_master), (SELECT COUNT(*) FROM legacy_product), (SELECT COUNT(*) FROM dim_products),
       (SELECT COUNT(*) FROM product_master) + (SELECT COUNT(*) FROM legacy_product) - (SELECT COUNT(*) FROM dim_products)
