-- Last paid purchase, paid orders and spend per person over all deliveries, each counted once.
WITH paid AS (
    SELECT order_id, COALESCE(SUM(CAST(round(payment_value * 100) AS BIGINT)), 0) AS cents
    FROM order_payments GROUP BY order_id),
sent AS (SELECT DISTINCT * FROM order_deliveries)
SELECT a.customer_unique_id, max(CAST(s.order_purchase_timestamp AS DATE)) AS last_purchase_date,
       count(*) AS Frequency, CAST(sum(p.cents) AS DOUBLE) / 100 AS Monetary
FROM sent s
JOIN buyer_accounts a ON s.customer_id = a.customer_id
JOIN paid p ON s.order_id = p.order_id
GROUP BY a.customer_unique_id
