SELECT *, CAST(CAST(Quantity * UnitPrice AS DECIMAL(30,4)) * CAST(1 - Discount AS DECIMAL(6,4)) AS DECIMAL(37,8)) AS SalesAmount
FROM lines
