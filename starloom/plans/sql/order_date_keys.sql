SELECT h.OrderID, h.OrderDate, h.ShippedDate, o.DateKey AS OrderDateKey, s.DateKey AS ShippedDateKey
FROM headers h LEFT JOIN dim_date o ON CAST(h.OrderDate AS DATE) = o.Date
LEFT JOIN dim_date s ON CAST(h.ShippedDate AS DATE) = s.Date
