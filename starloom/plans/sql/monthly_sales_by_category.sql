SELECT d.Year, d.Month, p.CategoryName, SUM(f.SalesAmount) AS TotalSales, CAST(SUM(f.OrderQuantity) AS BIGINT) AS TotalQuantity,
       COUNT(DISTINCT f.OrderID) AS TotalOrders
FROM fact f JOIN dim_date d ON f.OrderDateKey = d.DateKey JOIN dim_products p ON f.ProductID = p.ProductKey
GROUP BY d.Year, d.Month, p.CategoryName
