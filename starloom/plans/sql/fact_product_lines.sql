SELECT f.OrderID, f.ProductID, p.ProductName, p.CategoryName, f.OrderQuantity, f.SalesAmount
FROM fact f JOIN dim_products p ON f.ProductID = p.ProductKey
