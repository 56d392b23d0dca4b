SELECT d.Year, d.Month, c.CustomerCountry AS Country, SUM(f.SalesAmount) AS TotalSales,
       CAST(SUM(f.OrderQuantity) AS BIGINT) AS TotalQuantity, COUNT(DISTINCT f.OrderID) AS TotalOrders
FROM fact f JOIN dim_date d ON f.OrderDateKey = d.DateKey JOIN dim_customers c ON f.CustomerID = c.CustomerKey
GROUP BY d.Year, d.Month, c.CustomerCountry
