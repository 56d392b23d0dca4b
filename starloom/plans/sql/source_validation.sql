SELECT * FROM (
  SELECT 'order_header' AS TableName, 'repeated_row' AS CheckName, (SELECT COUNT(*) FROM order_header) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_header)) AS Violations
  UNION ALL SELECT 'legacy_order_header', 'repeated_row', (SELECT COUNT(*) FROM legacy_order_header) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM legacy_order_header))
  UNION ALL SELECT 'order_detail', 'repeated_row', (SELECT COUNT(*) FROM order_detail) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_detail))
  UNION ALL SELECT 'legacy_order_detail', 'repeated_row', (SELECT COUNT(*) FROM legacy_order_detail) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM legacy_order_detail))
  UNION ALL SELECT 'order_detail', 'repeated_key', (SELECT COUNT(*) FROM order_detail) - (SELECT COUNT(*) FROM (SELECT DISTINCT OrderID, ProductID FROM order_detail))
  UNION ALL SELECT 'legacy_order_detail', 'repeated_key', (SELECT COUNT(*) FROM legacy_order_detail) - (SELECT COUNT(*) FROM (SELECT DISTINCT OrderID, ProductID FROM legacy_order_detail))
  UNION ALL SELECT t, 'unknown_customer', COUNT(*) FILTER (WHERE CustomerID IS NOT NULL AND CustomerID NOT IN (SELECT CustomerID FROM customer_master WHERE CustomerID IS NOT NULL)) FROM (SELECT 'order_header' AS t, * FROM order_header UNION ALL BY NAME SELECT 'legacy_order_header' AS t, * FROM legacy_order_header) h GROUP BY t
  UNION ALL SELECT t, 'unknown_employee', COUNT(*) FILTER (WHERE EmployeeID IS NOT NULL AND EmployeeID NOT IN (SELECT EmployeeID FROM employee_master)) FROM (SELECT 'order_header' AS t, * FROM order_header UNION ALL BY NAME SELECT 'legacy_order_header' AS t, * FROM legacy_order_header) h GROUP BY t
  UNION ALL SELECT t, 'unknown_shipper', COUNT(*) FILTER (WHERE ShipVia IS NOT NULL AND ShipVia NOT IN (SELECT ShipperID FROM shipper_master)) FROM (SELECT 'order_header' AS t, * FROM order_header UNION ALL BY NAME SELECT 'legacy_order_header' AS t, * FROM legacy_order_header) h GROUP BY t
  UNION ALL SELECT t, 'shipped_before_order', COUNT(*) FILTER (WHERE ShippedDate < OrderDate) FROM (SELECT 'order_header' AS t, * FROM order_header UNION ALL BY NAME SELECT 'legacy_order_header' AS t, * FROM legacy_order_header) h GROUP BY t
  UNION ALL SELECT t, 'orphan_order', COUNT(*) FILTER (WHERE OrderID IS NULL OR OrderID NOT IN (SELECT OrderID FROM headers WHERE OrderID IS NOT NULL)) FROM (SELECT 'order_detail' AS t, * FROM order_detail UNION ALL BY NAME SELECT 'legacy_order_detail' AS t, * FROM legacy_order_detail) d GROUP BY t
  UNION ALL SELECT t, 'unknown_product', COUNT(*) FILTER (WHERE ProductID IS NOT NULL AND ProductID NOT IN (SELECT ProductID FROM product_master)) FROM (SELECT 'order_detail' AS t, * FROM order_detail UNION ALL BY NAME SELECT 'legacy_order_detail' AS t, * FROM legacy_order_detail) d GROUP BY t
  UNION ALL SELECT t, 'missing_measure', COUNT(*) FILTER (WHERE UnitPrice IS NULL OR Quantity IS NULL OR Discount IS NULL) FROM (SELECT 'order_detail' AS t, * FROM order_detail UNION ALL BY NAME SELECT 'legacy_order_detail' AS t, * FROM legacy_order_detail) d GROUP BY t
  UNION ALL SELECT t, 'nonpositive_quantity', COUNT(*) FILTER (WHERE Quantity <= 0) FROM (SELECT 'order_detail' AS t, * FROM order_detail UNION ALL BY NAME SELECT 'legacy_order_detail' AS t, * FROM legacy_order_detail) d GROUP BY t
  UNION ALL SELECT 'product_master', 'unknown_category', COUNT(*) FILTER (WHERE CategoryID IS NOT NULL AND CategoryID NOT IN (SELECT CategoryID FROM category_master)) FROM product_master
) v
