-- Final per-person last paid purchase, paid order rows and spend.
WITH paid AS (
    SELECT order_id, COALESCE(SUM(CAST(round(payment_value * 100) AS BIGINT)), 0) AS cents
    FROM order_payments GROUP BY order_id),
po AS (
    SELECT a.customer_unique_id, CAST(h.order_purchase_timestamp AS DATE) AS d, p.cents
    FROM order_headers h
    JOIN buyer_accounts a ON h.customer_id = a.customer_id
    JOIN paid p ON h.order_id = p.order_id)
SELECT customer_unique_id, max(d) AS last_purchase_date, CAST(count(*) AS BIGINT) AS Frequency,
       CAST(sum(cents) AS DOUBLE) / 100 AS Monetary
FROM po GROUP BY customer_unique_id
