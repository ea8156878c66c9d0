-- For each link between raw tables, the rows and values that a join would lose.
WITH l AS (
    SELECT 'order_headers.customer_id' AS link, 'buyer_accounts' AS target, customer_id AS v FROM order_headers
    UNION ALL SELECT 'order_lines.order_id' AS link, 'order_headers' AS target, order_id AS v FROM order_lines
    UNION ALL SELECT 'order_payments.order_id' AS link, 'order_headers' AS target, order_id AS v FROM order_payments
    UNION ALL SELECT 'order_reviews.order_id' AS link, 'order_headers' AS target, order_id AS v FROM order_reviews
    UNION ALL SELECT 'order_lines.seller_id' AS link, 'merchants' AS target, seller_id AS v FROM order_lines
    UNION ALL SELECT 'order_lines.product_id' AS link, 'catalog_products' AS target, product_id AS v FROM order_lines
    UNION ALL SELECT 'catalog_products.product_category_name' AS link, 'category_names' AS target, product_category_name AS v FROM catalog_products
    UNION ALL SELECT 'buyer_accounts.customer_zip_code_prefix' AS link, 'zip_geo' AS target, customer_zip_code_prefix AS v FROM buyer_accounts
    UNION ALL SELECT 'merchants.seller_zip_code_prefix' AS link, 'zip_geo' AS target, seller_zip_code_prefix AS v FROM merchants),
k AS (
    SELECT DISTINCT 'order_headers.customer_id' AS link, customer_id AS v FROM buyer_accounts WHERE customer_id IS NOT NULL
    UNION ALL SELECT DISTINCT 'order_lines.order_id' AS link, order_id AS v FROM order_headers WHERE order_id IS NOT NULL
    UNION ALL SELECT DISTINCT 'order_payments.order_id' AS link, order_id AS v FROM order_headers WHERE order_id IS NOT NULL
    UNION ALL SELECT DISTINCT 'order_reviews.order_id' AS link, order_id AS v FROM order_headers WHERE order_id IS NOT NULL
    UNION ALL SELECT DISTINCT 'order_lines.seller_id' AS link, seller_id AS v FROM merchants WHERE seller_id IS NOT NULL
    UNION ALL SELECT DISTINCT 'order_lines.product_id' AS link, product_id AS v FROM catalog_products WHERE product_id IS NOT NULL
    UNION ALL SELECT DISTINCT 'catalog_products.product_category_name' AS link, product_category_name AS v FROM category_names WHERE product_category_name IS NOT NULL
    UNION ALL SELECT DISTINCT 'buyer_accounts.customer_zip_code_prefix' AS link, geolocation_zip_code_prefix AS v FROM zip_geo WHERE geolocation_zip_code_prefix IS NOT NULL
    UNION ALL SELECT DISTINCT 'merchants.seller_zip_code_prefix' AS link, geolocation_zip_code_prefix AS v FROM zip_geo WHERE geolocation_zip_code_prefix IS NOT NULL),
unused AS (SELECT link, count(*) AS n FROM k ANTI JOIN l USING (link, v) GROUP BY link)
SELECT l.link, l.target, count(*) AS linking_rows, count(*) FILTER (l.v IS NULL) AS null_rows,
       count(*) FILTER (l.v IS NOT NULL AND k.v IS NULL) AS dangling_rows,
       count(DISTINCT l.v) FILTER (k.v IS NULL) AS dangling_keys, COALESCE(any_value(unused.n), 0) AS unused_keys
FROM l LEFT JOIN k ON k.link = l.link AND k.v = l.v LEFT JOIN unused ON unused.link = l.link
GROUP BY l.link, l.target
