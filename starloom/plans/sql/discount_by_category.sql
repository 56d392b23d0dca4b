SELECT p.CategoryName, CAST(SUM(f.OrderQuantity * f.SaleUnitPrice) AS DECIMAL(38,8)) AS GrossSales,
       CAST(SUM(f.SalesAmount) AS DECIMAL(38,8)) AS NetSales,
       CAST(SUM(f.OrderQuantity * f.SaleUnitPrice) - SUM(f.SalesAmount) AS DECIMAL(38,8)) AS DiscountGiven,
       COUNT(*) FILTER (WHERE f.Discount > 0) AS DiscountedLines
FROM fact f JOIN dim_products p ON f.ProductID = p.ProductKey
WHERE f.SalesAmount IS NOT NULL
GROUP BY p.CategoryName
