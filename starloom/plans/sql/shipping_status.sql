SELECT CASE WHEN ShippedDateKey IS NULL THEN 'Non Livré' ELSE 'Livré' END AS ShippingStatus,
       COUNT(*) AS OrderCount, SUM(SalesAmount) AS TotalSales, COUNT(DISTINCT OrderID) AS UniqueOrders
FROM fact GROUP BY 1
