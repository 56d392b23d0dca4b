SELECT p.CategoryName, COUNT(*) FILTER (WHERE f.OrderQuantity < 0) AS ReturnLines,
       CAST(COALESCE(-SUM(f.OrderQuantity) FILTER (WHERE f.OrderQuantity < 0), 0) AS BIGINT) AS ReturnedUnits,
       CAST(-SUM(f.SalesAmount) FILTER (WHERE f.OrderQuantity < 0) AS DECIMAL(38,8)) AS ReturnedValue,
       CAST(COALESCE(-SUM(f.OrderQuantity) FILTER (WHERE f.OrderQuantity < 0), 0) AS DOUBLE)
         / NULLIF(CAST(SUM(f.OrderQuantity) FILTER (WHERE f.OrderQuantity > 0) AS DOUBLE), 0) AS ReturnRate
FROM fact f JOIN dim_products p ON f.ProductID = p.ProductKey
GROUP BY p.CategoryName
