SELECT CategoryName, COUNT(*) AS Products, CAST(SUM(UnitsInStock) AS BIGINT) AS UnitsInStock,
       CAST(SUM(UnitsInStock * StandardPrice) AS DECIMAL(38,4)) AS StockValue
FROM dim_products GROUP BY CategoryName
