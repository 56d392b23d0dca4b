SELECT CASE GROUPING(c.CustomerCountry, c.CustomerCity) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'all' END AS Level,
       c.CustomerCountry AS Country, c.CustomerCity AS City, SUM(f.SalesAmount) AS TotalSales, COUNT(DISTINCT f.OrderID) AS TotalOrders
FROM fact f JOIN dim_customers c ON f.CustomerID = c.CustomerKey
GROUP BY ROLLUP (c.CustomerCountry, c.CustomerCity)
