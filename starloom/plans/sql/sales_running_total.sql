SELECT Year, Month, MonthlySales,
       SUM(MonthlySales) OVER (PARTITION BY Year ORDER BY Month RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS YearToDateSales
FROM (SELECT d.Year, d.Month, SUM(f.SalesAmount) AS MonthlySales FROM fact f JOIN dim_date d ON f.OrderDateKey = d.DateKey
      GROUP BY d.Year, d.Month) m
