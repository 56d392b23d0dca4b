SELECT printf('%04d-%02d', c // 12, c % 12 + 1) AS CohortMonth, CAST(m - c AS INTEGER) AS MonthsSince,
       CAST(MAX(COUNT(*)) FILTER (WHERE m = c) OVER (PARTITION BY c) AS BIGINT) AS CohortSize, COUNT(*) AS ActiveCustomers
FROM (SELECT CustomerID, m, MIN(m) OVER (PARTITION BY CustomerID) AS c
      FROM (SELECT DISTINCT CustomerID, (OrderDateKey // 10000) * 12 + (OrderDateKey // 100) % 100 - 1 AS m
            FROM fact WHERE CustomerID IS NOT NULL AND OrderDateKey IS NOT NULL) t) x
GROUP BY c, m
