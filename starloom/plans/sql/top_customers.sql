SELECT CAST(row_number() OVER (ORDER BY TotalSales DESC NULLS LAST, CustomerKey) AS INTEGER) AS Rank, *
FROM (SELECT c.CustomerKey, c.CustomerCompanyName, c.CustomerCountry, SUM(f.SalesAmount) AS TotalSales,
             COUNT(DISTINCT f.OrderID) AS TotalOrders
      FROM fact f JOIN dim_customers c ON f.CustomerID = c.CustomerKey
      GROUP BY c.CustomerKey, c.CustomerCompanyName, c.CustomerCountry) t
QUALIFY Rank <= 10
