SELECT e.EmployeeKey, d.Year, d.Month, SUM(f.SalesAmount) AS TotalSales, CAST(SUM(f.OrderQuantity) AS BIGINT) AS TotalQuantity,
       COUNT(DISTINCT f.OrderID) AS TotalOrders
FROM fact f JOIN dim_date d ON f.OrderDateKey = d.DateKey JOIN dim_employees e ON f.EmployeeID = e.EmployeeKey
GROUP BY e.EmployeeKey, d.Year, d.Month
