SELECT OrderID, OrderDate, CAST(OrderDate AS DATE) AS Date,
       CAST(year(OrderDate) * 10000 + month(OrderDate) * 100 + day(OrderDate) AS INTEGER) AS DateKey,
       CAST(year(OrderDate) AS INTEGER) AS Year, CAST(quarter(OrderDate) AS INTEGER) AS Quarter,
       CAST(month(OrderDate) AS INTEGER) AS Month, CAST(day(OrderDate) AS INTEGER) AS Day,
       strftime(OrderDate, '%A') AS DayName, strftime(OrderDate, '%B') AS MonthName
FROM headers
