SELECT OrderID, CustomerID, EmployeeID, OrderDate, RequiredDate, ShippedDate, ShipVia, Freight, ShipName, ShipAddress,
       ShipCity, ShipRegion, ShipPostalCode, ShipCountry, CAST(NULL AS VARCHAR) AS payment_type FROM order_header
UNION ALL
SELECT OrderID, CustomerID, EmployeeID, OrderDate, RequiredDate, ShippedDate, ShipVia, Freight, ShipName, ShipAddress,
       ShipCity, NULL, ShipPostalCode, ShipCountry, payment_type FROM legacy_order_header
