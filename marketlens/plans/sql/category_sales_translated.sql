-- Sales per product category with its English name.
WITH named AS (
    SELECT l.*, p.product_category_name
    FROM order_lines l LEFT JOIN catalog_products p ON p.product_id = l.product_id)
SELECT n.product_category_name, c.product_category_name_english,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT n.order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT n.seller_id) AS BIGINT) AS sellers,
       CAST(sum(CAST(round(n.price * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue,
       CAST(sum(CAST(round(n.freight_value * 100) AS BIGINT)) AS DOUBLE) / 100 AS freight
FROM named n LEFT JOIN category_names c ON c.product_category_name = n.product_category_name
GROUP BY n.product_category_name, c.product_category_name_english
