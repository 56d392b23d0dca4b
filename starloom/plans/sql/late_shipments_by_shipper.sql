SELECT s.ShipperID, s.CompanyName, COUNT(*) AS ShippedOrders,
       COUNT(*) FILTER (WHERE CAST(h.ShippedDate AS DATE) > CAST(h.RequiredDate AS DATE)) AS LateOrders,
       COUNT(*) FILTER (WHERE CAST(h.ShippedDate AS DATE) > CAST(h.RequiredDate AS DATE)) / CAST(COUNT(*) AS DOUBLE) AS LateRate
FROM headers h JOIN shipper_master s ON h.ShipVia = s.ShipperID
WHERE h.ShippedDate IS NOT NULL AND h.RequiredDate IS NOT NULL
GROUP BY s.ShipperID, s.CompanyName
