SELECT p.ProductKey, p.StandardPrice, COUNT(*) AS Lines, MIN(f.SaleUnitPrice) AS MinSalePrice, MAX(f.SaleUnitPrice) AS MaxSalePrice,
       AVG(f.SaleUnitPrice) AS AvgSalePrice, COUNT(*) FILTER (WHERE f.SaleUnitPrice < p.StandardPrice) AS BelowListLines
FROM fact f JOIN dim_products p ON f.ProductID = p.ProductKey
GROUP BY p.ProductKey, p.StandardPrice
