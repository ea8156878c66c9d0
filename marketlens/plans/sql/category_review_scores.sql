-- Review rows, reviewed orders and mean review score per product category.
WITH named AS (
    SELECT l.order_id, p.product_category_name
    FROM order_lines l LEFT JOIN catalog_products p ON p.product_id = l.product_id),
pairs AS (
    SELECT n.order_id, n.product_category_name, r.review_score
    FROM named n JOIN order_reviews r ON r.order_id = n.order_id),
per AS (
    SELECT product_category_name, CAST(count(*) AS BIGINT) AS review_rows,
           CAST(count(DISTINCT order_id) AS BIGINT) AS reviewed_orders,
           avg(CAST(review_score AS DOUBLE)) AS avg_review
    FROM pairs GROUP BY product_category_name)
SELECT per.product_category_name, c.product_category_name_english,
       per.review_rows, per.reviewed_orders, per.avg_review
FROM per LEFT JOIN category_names c ON c.product_category_name = per.product_category_name
