SELECT OrderID, COUNT(*) AS Lines, CAST(SUM(OrderQuantity) AS BIGINT) AS TotalQuantity, SUM(SalesAmount) AS OrderAmount,
       MAX(Freight) AS Freight, MIN(CustomerID) AS CustomerID, MIN(OrderDateKey) AS OrderDateKey
FROM fact WHERE OrderID IS NOT NULL GROUP BY OrderID
