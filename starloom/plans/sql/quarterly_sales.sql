SELECT d.Year, d.Quarter, SUM(f.SalesAmount) AS TotalSales, CAST(SUM(f.OrderQuantity) AS BIGINT) AS TotalQuantity,
       COUNT(DISTINCT f.OrderID) AS TotalOrders
FROM fact f JOIN dim_date d ON f.OrderDateKey = d.DateKey
GROUP BY d.Year, d.Quarter
