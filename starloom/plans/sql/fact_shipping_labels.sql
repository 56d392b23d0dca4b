SELECT OrderID, ProductID, ShippedDateKey, CASE WHEN ShippedDateKey IS NULL THEN 'Non Livré' ELSE 'Livré' END AS ShippingStatus
FROM fact
