-- Clean zip prefix, city and state of every account and merchant.
WITH g AS (
    SELECT CASE WHEN length(trim(geolocation_zip_code_prefix)) < 5 THEN lpad(trim(geolocation_zip_code_prefix), 5, '0')
                ELSE trim(geolocation_zip_code_prefix) END AS zip_prefix,
           trim(regexp_replace(lower(strip_accents(geolocation_city)), '[\s\p{Z}]+', ' ', 'g')) AS city,
           upper(trim(geolocation_state)) AS state
    FROM zip_geo),
best AS (
    SELECT zip_prefix, city, state,
           row_number() OVER (PARTITION BY zip_prefix ORDER BY count(*) DESC, city NULLS FIRST, state NULLS FIRST) AS place
    FROM g GROUP BY zip_prefix, city, state),
e AS (
    SELECT 'buyer' AS kind, customer_id AS id, trim(customer_zip_code_prefix) AS zip, customer_city AS city, customer_state AS state
    FROM buyer_accounts
    UNION ALL
    SELECT 'seller', seller_id, trim(seller_zip_code_prefix), seller_city, seller_state FROM merchants),
ez AS (SELECT *, CASE WHEN length(zip) < 5 THEN lpad(zip, 5, '0') ELSE zip END AS zip_prefix FROM e)
SELECT ez.kind, ez.id, ez.zip_prefix,
       CASE WHEN b.place = 1 THEN b.city ELSE trim(regexp_replace(lower(strip_accents(ez.city)), '[\s\p{Z}]+', ' ', 'g')) END AS city,
       CASE WHEN b.place = 1 THEN b.state ELSE upper(trim(ez.state)) END AS state,
       b.place IS NOT NULL AS matched
FROM ez LEFT JOIN best b ON b.zip_prefix = ez.zip_prefix AND b.place = 1
