, held AS (SELECT DISTINCT OrderID, ProductID FROM lines WHERE ProductID IS NOT NULL),
n AS (SELECT ProductID, count(*) AS orders FROM held GROUP BY ProductID),
pairs AS (
  SELECT a.ProductID AS ProductA, b.ProductID AS ProductB, count(*) AS together
  FROM held a JOIN held b ON a.OrderID = b.OrderID AND a.ProductID < b.ProductID GROUP BY ALL
)
SELECT ProductA, ProductB, together, a.orders, b.orders, together / a.orders, together / b.orders,
       together * (SELECT count(DISTINCT OrderID) FROM held) / (a.orders * b.orders)
FROM pairs JOIN n a ON a.ProductID = ProductA JOIN n b ON b.ProductID = ProductB
