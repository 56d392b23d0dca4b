SELECT COUNT(*) AS Months,
       CASE WHEN COUNT(*) >= 2 THEN regr_slope(y, x) END AS Slope,
       CASE WHEN COUNT(*) >= 2 THEN regr_intercept(y, x - (SELECT MIN(d.Year * 12 + d.Month - 1) FROM fact f JOIN dim_date d ON f.OrderDateKey = d.DateKey)) END AS Intercept,
       CASE WHEN COUNT(*) >= 2 AND regr_slope(y, x) < 0 THEN 'down' WHEN COUNT(*) >= 2 AND regr_slope(y, x) > 0 THEN 'up' ELSE 'flat' END AS Direction
FROM (SELECT CAST(d.Year * 12 + d.Month - 1 AS DOUBLE) AS x, CAST(SUM(f.SalesAmount) AS DOUBLE) AS y
      FROM fact f JOIN dim_date d ON f.OrderDateKey = d.DateKey GROUP BY d.Year, d.Month
      HAVING SUM(f.SalesAmount) IS NOT NULL) m
