, ranked AS (
  SELECT *, 0 AS src FROM (SELECT OrderID, CustomerID, EmployeeID, OrderDate, RequiredDate, ShippedDate, ShipVia, Freight FROM order_header)
  UNION ALL
  SELECT *, 1 FROM (SELECT OrderID, CustomerID, EmployeeID, OrderDate, RequiredDate, ShippedDate, ShipVia, Freight FROM legacy_order_header)
),
one AS (
  SELECT * FROM ranked QUALIFY row_number() OVER (PARTITION BY OrderID ORDER BY src, OrderDate NULLS LAST, CustomerID NULLS LAST,
    EmployeeID NULLS LAST, RequiredDate NULLS LAST, ShippedDate NULLS LAST, ShipVia NULLS LAST, Freight NULLS LAST) = 1
),
coded AS (
  SELECT * REPLACE (coalesce((SELECT min(CustomerID) FROM customer_master c WHERE c.CustomerID = one.CustomerID),
    (SELECT min(CustomerID) FROM customer_master c WHERE lower(trim(c.CustomerID, ' ')) = lower(trim(one.CustomerID, ' '))), CustomerID) AS CustomerID)
  FROM one
)
SELECT l.OrderID, h.CustomerID, h.EmployeeID, h.ShipVia, l.ProductID, CAST(strftime(h.OrderDate, '%Y%m%d') AS INTEGER),
       CAST(strftime(h.ShippedDate, '%Y%m%d') AS INTEGER), l.Quantity, l.UnitPrice, l.Discount,
       l.Quantity * l.UnitPrice * CAST(1 - l.Discount AS DECIMAL(6,4)), h.Freight,
       list_filter([CASE WHEN h.OrderID IS NULL THEN 'order' END,
         CASE WHEN h.CustomerID IS NULL OR h.CustomerID NOT IN (SELECT CustomerID FROM customer_master) THEN 'customer' END,
         CASE WHEN h.EmployeeID IS NULL OR h.EmployeeID NOT IN (SELECT EmployeeID FROM employee_master) THEN 'employee' END,
         CASE WHEN h.ShipVia IS NULL OR h.ShipVia NOT IN (SELECT ShipperID FROM shipper_master) THEN 'shipper' END,
         CASE WHEN l.ProductID IS NULL OR l.ProductID NOT IN (SELECT ProductID FROM product_master) THEN 'product' END,
         CASE WHEN l.Quantity * l.UnitPrice * l.Discount IS NULL THEN 'amount' END], lambda p: p IS NOT NULL)
FROM lines l LEFT JOIN coded h ON h.OrderID = l.OrderID
