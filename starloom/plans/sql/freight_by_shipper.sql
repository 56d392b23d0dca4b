SELECT s.ShipperID, s.CompanyName, COUNT(DISTINCT c.OrderID) AS Orders, CAST(SUM(c.Freight) AS DECIMAL(29,4)) AS TotalFreight,
       AVG(CAST(c.Freight AS DOUBLE)) AS AvgFreight
FROM (SELECT DISTINCT OrderID, ShipVia, Freight FROM headers) c JOIN shipper_master s ON c.ShipVia = s.ShipperID
GROUP BY s.ShipperID, s.CompanyName
