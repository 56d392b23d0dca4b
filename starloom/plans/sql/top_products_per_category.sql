SELECT CategoryName, Rank, ProductName, TotalQuantity, TotalSales, TotalOrders, AvgPrice FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY CategoryName ORDER BY TotalSales DESC NULLS LAST, ProductName NULLS FIRST) AS INTEGER) AS Rank
  FROM (SELECT p.ProductName, p.CategoryName, CAST(SUM(f.OrderQuantity) AS BIGINT) AS TotalQuantity, SUM(f.SalesAmount) AS TotalSales,
               COUNT(DISTINCT f.OrderID) AS TotalOrders, AVG(f.SaleUnitPrice) AS AvgPrice
        FROM fact f JOIN dim_products p ON f.ProductID = p.ProductKey
        GROUP BY p.ProductName, p.CategoryName) s) r
WHERE Rank <= 3
