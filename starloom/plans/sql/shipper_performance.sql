SELECT s.ShipperKey, s.ShipperCompanyName, COUNT(*) AS Lines, SUM(f.SalesAmount) AS TotalSales,
       COUNT(DISTINCT f.OrderID) AS TotalOrders,
       COUNT(DISTINCT CASE WHEN f.ShippedDateKey IS NOT NULL THEN f.OrderID END) AS ShippedOrders,
       (SELECT AVG(date_diff('day', strptime(CAST(t.OrderDateKey AS VARCHAR), '%Y%m%d'),
                                    strptime(CAST(t.ShippedDateKey AS VARCHAR), '%Y%m%d')))
        FROM (SELECT DISTINCT OrderID, OrderDateKey, ShippedDateKey FROM fact x
              WHERE x.ShipperID = s.ShipperKey AND x.OrderDateKey IS NOT NULL AND x.ShippedDateKey IS NOT NULL) t) AS AvgDaysToShip
FROM fact f JOIN dim_shippers s ON f.ShipperID = s.ShipperKey
GROUP BY s.ShipperKey, s.ShipperCompanyName
