SELECT c.Year, c.Month, c.MonthlySales, p.MonthlySales AS PrevYearSales,
       CASE WHEN p.MonthlySales = 0 THEN NULL
            ELSE CAST(c.MonthlySales - p.MonthlySales AS DOUBLE) / CAST(p.MonthlySales AS DOUBLE) END AS Growth
FROM (SELECT d.Year, d.Month, SUM(f.SalesAmount) AS MonthlySales FROM fact f JOIN dim_date d ON f.OrderDateKey = d.DateKey
      GROUP BY d.Year, d.Month) c
LEFT JOIN (SELECT d.Year, d.Month, SUM(f.SalesAmount) AS MonthlySales FROM fact f JOIN dim_date d ON f.OrderDateKey = d.DateKey
           GROUP BY d.Year, d.Month) p ON p.Year = c.Year - 1 AND p.Month = c.Month
