-- Distance between buyer and seller for every order line, and how it goes with dispatch days.
WITH p AS (
    SELECT lpad(trim(geolocation_zip_code_prefix), 5, '0') AS zip_prefix, radians(avg(geolocation_lat)) AS lat, radians(avg(geolocation_lng)) AS lng
    FROM zip_geo GROUP BY 1),
o AS (
    SELECT order_id, max(customer_id) AS customer_id,
           date_diff('day', CAST(max(order_purchase_timestamp) AS DATE), CAST(max(order_delivered_carrier_date) AS DATE)) AS days
    FROM order_headers WHERE order_id IS NOT NULL GROUP BY order_id),
b AS (SELECT a.customer_id, p.lat, p.lng FROM buyer_accounts a JOIN p ON p.zip_prefix = lpad(trim(a.customer_zip_code_prefix), 5, '0')),
s AS (SELECT m.seller_id, p.lat, p.lng FROM merchants m JOIN p ON p.zip_prefix = lpad(trim(m.seller_zip_code_prefix), 5, '0')),
d AS (
    SELECT l.order_id, l.order_item_id, CAST(o.days AS INTEGER) AS dispatch_days,
           CASE WHEN b.lat IS NOT NULL AND s.lat IS NOT NULL THEN
               2 * 6371 * asin(sqrt(least(1.0, pow(sin((s.lat - b.lat) / 2), 2) + cos(b.lat) * cos(s.lat) * pow(sin((s.lng - b.lng) / 2), 2)))) END AS distance_km
    FROM order_lines l LEFT JOIN o ON o.order_id = l.order_id
    LEFT JOIN b ON b.customer_id = o.customer_id LEFT JOIN s ON s.seller_id = l.seller_id)
SELECT order_id, order_item_id, distance_km, dispatch_days, (SELECT corr(distance_km, dispatch_days) FROM d) AS distance_dispatch_corr
FROM d
