SELECT s.SupplierKey, s.SupplierCompanyName, s.Country, SUM(f.SalesAmount) AS TotalSales,
       CAST(SUM(f.OrderQuantity) AS BIGINT) AS TotalQuantity, COUNT(DISTINCT f.OrderID) AS TotalOrders
FROM fact f JOIN product_master pm ON f.ProductID = pm.ProductID JOIN dim_suppliers s ON pm.SupplierID = s.SupplierKey
GROUP BY s.SupplierKey, s.SupplierCompanyName, s.Country
