, buyers AS (
  SELECT CustomerID, max(strptime(OrderDateKey::varchar, '%Y%m%d')::date) AS last, count(DISTINCT OrderID) AS orders,
         sum(SalesAmount) AS sales
  FROM fact WHERE CustomerID IN (SELECT CustomerKey FROM dim_customers WHERE CustomerKey IS NOT NULL) GROUP BY CustomerID
)
SELECT CustomerID, datediff('day', last, (SELECT max(last) FROM buyers)), orders, sales,
       1 + 5 * (rank() OVER (ORDER BY last) - 1) // count(*) OVER (),
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER (),
       1 + 5 * (rank() OVER (ORDER BY sales NULLS FIRST) - 1) // count(*) OVER ()
FROM buyers
