SELECT p.CategoryName, CAST(SUM(f.OrderQuantity) AS BIGINT) AS TotalQuantity, SUM(f.SalesAmount) AS TotalSales,
       COUNT(DISTINCT f.OrderID) AS TotalOrders, COUNT(DISTINCT f.ProductID) AS TotalProducts
FROM fact f JOIN dim_products p ON f.ProductID = p.ProductKey
GROUP BY p.CategoryName
