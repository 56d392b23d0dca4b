SELECT 'customer' AS Role,
       COUNT(*) FILTER (WHERE CustomerID IS NULL) AS NullRows,
       COUNT(*) FILTER (WHERE CustomerID IS NOT NULL AND CustomerID NOT IN (SELECT CustomerKey FROM dim_customers WHERE CustomerKey IS NOT NULL)) AS UnmatchedRows,
       SUM(SalesAmount) FILTER (WHERE CustomerID IS NULL OR CustomerID NOT IN (SELECT CustomerKey FROM dim_customers WHERE CustomerKey IS NOT NULL)) AS LostSales
FROM fact
UNION ALL
SELECT 'employee', COUNT(*) FILTER (WHERE EmployeeID IS NULL),
       COUNT(*) FILTER (WHERE EmployeeID IS NOT NULL AND EmployeeID NOT IN (SELECT EmployeeKey FROM dim_employees)),
       SUM(SalesAmount) FILTER (WHERE EmployeeID IS NULL OR EmployeeID NOT IN (SELECT EmployeeKey FROM dim_employees))
FROM fact
UNION ALL
SELECT 'product', COUNT(*) FILTER (WHERE ProductID IS NULL),
       COUNT(*) FILTER (WHERE ProductID IS NOT NULL AND ProductID NOT IN (SELECT ProductKey FROM dim_products WHERE ProductKey IS NOT NULL)),
       SUM(SalesAmount) FILTER (WHERE ProductID IS NULL OR ProductID NOT IN (SELECT ProductKey FROM dim_products WHERE ProductKey IS NOT NULL))
FROM fact
UNION ALL
SELECT 'order_date', COUNT(*) FILTER (WHERE OrderDateKey IS NULL),
       COUNT(*) FILTER (WHERE OrderDateKey IS NOT NULL AND OrderDateKey NOT IN (SELECT DateKey FROM dim_date)),
       SUM(SalesAmount) FILTER (WHERE OrderDateKey IS NULL OR OrderDateKey NOT IN (SELECT DateKey FROM dim_date))
FROM fact
UNION ALL
SELECT 'shipper', COUNT(*) FILTER (WHERE ShipperID IS NULL),
       COUNT(*) FILTER (WHERE ShipperID IS NOT NULL AND ShipperID NOT IN (SELECT ShipperKey FROM dim_shippers)),
       SUM(SalesAmount) FILTER (WHERE ShipperID IS NULL OR ShipperID NOT IN (SELECT ShipperKey FROM dim_shippers))
FROM fact
