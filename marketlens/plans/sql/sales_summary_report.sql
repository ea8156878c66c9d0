-- Sales by every subset of month, buyer state and category.
WITH h AS (
    SELECT order_id, any_value(customer_id) AS customer_id, any_value(order_purchase_timestamp) AS ts
    FROM order_headers GROUP BY order_id),
l AS (
    SELECT l.order_id, a.customer_unique_id AS person, CAST(date_trunc('month', h.ts) AS DATE) AS purchase_month,
           upper(trim(a.customer_state)) AS customer_state, p.product_category_name,
           CAST(round(l.price * 100) AS BIGINT) AS price, CAST(round(l.freight_value * 100) AS BIGINT) AS freight
    FROM order_lines l
    LEFT JOIN h ON h.order_id = l.order_id
    LEFT JOIN buyer_accounts a ON a.customer_id = h.customer_id
    LEFT JOIN catalog_products p ON p.product_id = l.product_id)
SELECT grouping(purchase_month) = 0 AS by_month, grouping(customer_state) = 0 AS by_state,
       grouping(product_category_name) = 0 AS by_category, purchase_month, customer_state, product_category_name,
       count(*) AS lines, count(DISTINCT order_id) AS orders, count(DISTINCT person) AS persons,
       CAST(sum(price) AS DOUBLE) / 100 AS revenue, CAST(sum(freight) AS DOUBLE) / 100 AS freight
FROM l GROUP BY CUBE (purchase_month, customer_state, product_category_name)
