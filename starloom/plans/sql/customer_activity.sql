SELECT CustomerID, MIN(OrderDateKey) AS FirstOrderDateKey, MAX(OrderDateKey) AS LastOrderDateKey,
       COUNT(DISTINCT OrderID) AS TotalOrders, SUM(SalesAmount) AS TotalSales,
       COUNT(DISTINCT OrderDateKey // 100) AS ActiveMonths
FROM fact WHERE CustomerID IS NOT NULL GROUP BY CustomerID
