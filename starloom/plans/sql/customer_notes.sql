SELECT ID AS CustomerID, Notes FROM legacy_customer WHERE Notes IS NOT NULL
