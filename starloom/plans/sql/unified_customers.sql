, primary_keys AS (
  SELECT *, nullif(regexp_replace(trim(lower(CompanyName), ' '), ' +', ' ', 'g'), '') AS name FROM customer_master
),
legacy_keys AS (
  SELECT *, nullif(regexp_replace(trim(lower(Company), ' '), ' +', ' ', 'g'), '') AS name FROM legacy_customer
),
owned AS (
  SELECT l.*, (SELECT min(p.CustomerID) FROM primary_keys p WHERE p.name = l.name AND p.PostalCode = l.zip_postal_code) AS owner,
         coalesce((SELECT min(o.ID) FROM legacy_keys o WHERE o.name = l.name AND o.zip_postal_code = l.zip_postal_code), l.ID) AS first_id
  FROM legacy_keys l
)
SELECT p.CustomerID, NULL AS LegacyID, p.CompanyName, p.ContactName, p.Country, p.City,
       (SELECT count(*) FROM owned o WHERE o.owner = p.CustomerID) AS LegacyRows,
       coalesce((SELECT list(Notes ORDER BY ID) FROM owned o WHERE o.owner = p.CustomerID AND Notes <> ''), []) AS Notes
FROM customer_master p
UNION ALL
SELECT NULL, o.ID, o.Company, o.first_name || ' ' || o.last_name, o.country_region, o.City,
       (SELECT count(*) FROM owned x WHERE x.owner IS NULL AND x.first_id = o.ID),
       coalesce((SELECT list(Notes ORDER BY ID) FROM owned x WHERE x.owner IS NULL AND x.first_id = o.ID AND Notes <> ''), [])
FROM owned o WHERE o.owner IS NULL AND o.first_id = o.ID
