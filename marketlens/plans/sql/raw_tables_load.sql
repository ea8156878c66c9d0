-- Rows read, written and quarantined (missing key) per raw table.
SELECT 'buyer_accounts' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE customer_id IS NOT NULL AND trim(CAST(customer_id AS VARCHAR)) <> '') AS BIGINT) AS rows_written,
       CAST(count(*) FILTER (WHERE customer_id IS NULL OR trim(CAST(customer_id AS VARCHAR)) = '') AS BIGINT) AS rows_quarantined
FROM buyer_accounts
UNION ALL
SELECT 'order_headers' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE order_id IS NOT NULL AND trim(CAST(order_id AS VARCHAR)) <> '') AS BIGINT) AS rows_written,
       CAST(count(*) FILTER (WHERE order_id IS NULL OR trim(CAST(order_id AS VARCHAR)) = '') AS BIGINT) AS rows_quarantined
FROM order_headers
UNION ALL
SELECT 'order_lines' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE order_id IS NOT NULL AND trim(CAST(order_id AS VARCHAR)) <> '') AS BIGINT) AS rows_written,
       CAST(count(*) FILTER (WHERE order_id IS NULL OR trim(CAST(order_id AS VARCHAR)) = '') AS BIGINT) AS rows_quarantined
FROM order_lines
UNION ALL
SELECT 'order_payments' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE order_id IS NOT NULL AND trim(CAST(order_id AS VARCHAR)) <> '') AS BIGINT) AS rows_written,
       CAST(count(*) FILTER (WHERE order_id IS NULL OR trim(CAST(order_id AS VARCHAR)) = '') AS BIGINT) AS rows_quarantined
FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE review_id IS NOT NULL AND trim(CAST(review_id AS VARCHAR)) <> '') AS BIGINT) AS rows_written,
       CAST(count(*) FILTER (WHERE review_id IS NULL OR trim(CAST(review_id AS VARCHAR)) = '') AS BIGINT) AS rows_quarantined
FROM order_reviews
UNION ALL
SELECT 'merchants' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE seller_id IS NOT NULL AND trim(CAST(seller_id AS VARCHAR)) <> '') AS BIGINT) AS rows_written,
       CAST(count(*) FILTER (WHERE seller_id IS NULL OR trim(CAST(seller_id AS VARCHAR)) = '') AS BIGINT) AS rows_quarantined
FROM merchants
UNION ALL
SELECT 'catalog_products' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE product_id IS NOT NULL AND trim(CAST(product_id AS VARCHAR)) <> '') AS BIGINT) AS rows_written,
       CAST(count(*) FILTER (WHERE product_id IS NULL OR trim(CAST(product_id AS VARCHAR)) = '') AS BIGINT) AS rows_quarantined
FROM catalog_products
UNION ALL
SELECT 'category_names' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE product_category_name IS NOT NULL AND trim(CAST(product_category_name AS VARCHAR)) <> '') AS BIGINT) AS rows_written,
       CAST(count(*) FILTER (WHERE product_category_name IS NULL OR trim(CAST(product_category_name AS VARCHAR)) = '') AS BIGINT) AS rows_quarantined
FROM category_names
UNION ALL
SELECT 'zip_geo' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE geolocation_zip_code_prefix IS NOT NULL AND trim(CAST(geolocation_zip_code_prefix AS VARCHAR)) <> '') AS BIGINT) AS rows_written,
       CAST(count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL OR trim(CAST(geolocation_zip_code_prefix AS VARCHAR)) = '') AS BIGINT) AS rows_quarantined
FROM zip_geo
