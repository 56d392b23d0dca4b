SELECT d.DayName, COUNT(*) AS Lines, SUM(f.SalesAmount) AS TotalSales, COUNT(DISTINCT f.OrderID) AS TotalOrders
FROM fact f JOIN dim_date d ON f.OrderDateKey = d.DateKey
GROUP BY d.DayName
