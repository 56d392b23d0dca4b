-- Shared definitions of the consolidated tables and the star, over the source tables.
lines_stacked AS (
  SELECT OrderID, ProductID, UnitPrice, Quantity, Discount, 0 AS src FROM order_detail
  UNION ALL
  SELECT OrderID, ProductID, UnitPrice, Quantity, Discount, 1 AS src FROM legacy_order_detail
),
lines AS (
  SELECT OrderID, ProductID, UnitPrice, Quantity, Discount FROM (
    SELECT *, row_number() OVER (PARTITION BY OrderID, ProductID
                                 ORDER BY src, UnitPrice NULLS FIRST, Quantity NULLS FIRST, Discount NULLS FIRST) AS rn
    FROM lines_stacked) t
  WHERE rn = 1
),
headers AS (
  SELECT OrderID, CustomerID, EmployeeID, OrderDate, RequiredDate, ShippedDate, ShipVia, Freight FROM order_header
  UNION ALL
  SELECT OrderID, CustomerID, EmployeeID, OrderDate, RequiredDate, ShippedDate, ShipVia, Freight FROM legacy_order_header
),
fact AS (
  SELECT l.OrderID, h.CustomerID, h.EmployeeID, h.ShipVia AS ShipperID, l.ProductID,
         CAST(year(h.OrderDate) * 10000 + month(h.OrderDate) * 100 + day(h.OrderDate) AS INTEGER) AS OrderDateKey,
         CAST(year(h.ShippedDate) * 10000 + month(h.ShippedDate) * 100 + day(h.ShippedDate) AS INTEGER) AS ShippedDateKey,
         l.Quantity AS OrderQuantity, l.UnitPrice AS SaleUnitPrice, l.Discount,
         CAST(CAST(l.Quantity * l.UnitPrice AS DECIMAL(30,4)) * CAST(1 - l.Discount AS DECIMAL(6,4)) AS DECIMAL(37,8)) AS SalesAmount,
         h.Freight
  FROM lines l LEFT JOIN headers h ON l.OrderID IS NOT DISTINCT FROM h.OrderID
),
all_dates AS (
  SELECT DISTINCT CAST(d AS DATE) AS Date FROM (
    SELECT OrderDate AS d FROM headers UNION ALL SELECT RequiredDate FROM headers UNION ALL SELECT ShippedDate FROM headers) t
  WHERE d IS NOT NULL
),
dim_date AS (
  SELECT CAST(year(Date) * 10000 + month(Date) * 100 + day(Date) AS INTEGER) AS DateKey, Date,
         CAST(year(Date) AS INTEGER) AS Year, CAST(quarter(Date) AS INTEGER) AS Quarter,
         CAST(month(Date) AS INTEGER) AS Month, CAST(day(Date) AS INTEGER) AS Day,
         strftime(Date, '%A') AS DayName, strftime(Date, '%B') AS MonthName
  FROM all_dates
),
customers_stacked AS (
  SELECT CustomerID, CompanyName, ContactName, City, Country, CAST(NULL AS VARCHAR) AS Notes,
         CAST(NULL AS BIGINT) AS ID, 0 AS src FROM customer_master
  UNION ALL
  SELECT NULL, NULL, NULL, City, NULL, Notes, ID, 1 FROM legacy_customer
),
dim_customers AS (
  SELECT CustomerID AS CustomerKey, CompanyName AS CustomerCompanyName, ContactName AS CustomerContactName,
         Country AS CustomerCountry, City AS CustomerCity, Notes AS CustomerNotes
  FROM (SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY src, ID NULLS FIRST) AS rn FROM customers_stacked) t
  WHERE rn = 1
),
products_stacked AS (
  SELECT ProductID, ProductName, CategoryID, UnitPrice, UnitsInStock, CAST(NULL AS BIGINT) AS ID, 0 AS src FROM product_master
  UNION ALL
  SELECT NULL, NULL, NULL, NULL, NULL, ID, 1 FROM legacy_product
),
dim_products AS (
  SELECT p.ProductID AS ProductKey, p.ProductName, c.CategoryName, p.UnitPrice AS StandardPrice, p.UnitsInStock
  FROM (SELECT *, row_number() OVER (PARTITION BY ProductID ORDER BY src, ID NULLS FIRST) AS rn FROM products_stacked) p
  LEFT JOIN category_master c ON p.CategoryID = c.CategoryID
  WHERE p.rn = 1
),
dim_employees AS (
  SELECT EmployeeID AS EmployeeKey, LastName, FirstName, Title, City, Country FROM employee_master
),
dim_shippers AS (
  SELECT ShipperID AS ShipperKey, CompanyName AS ShipperCompanyName FROM shipper_master
),
dim_suppliers AS (
  SELECT SupplierID AS SupplierKey, CompanyName AS SupplierCompanyName, Country FROM supplier_master
)
