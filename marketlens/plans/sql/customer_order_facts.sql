-- One row per paid order header row.
WITH paid AS (
    SELECT order_id, COALESCE(SUM(CAST(round(payment_value * 100) AS BIGINT)), 0) AS cents
    FROM order_payments GROUP BY order_id),
po AS (
    SELECT h.order_id, a.customer_unique_id, a.customer_city, a.customer_state,
           CAST(h.order_purchase_timestamp AS DATE) AS d, p.cents
    FROM order_headers h
    JOIN buyer_accounts a ON h.customer_id = a.customer_id
    JOIN paid p ON h.order_id = p.order_id)
SELECT order_id, customer_unique_id, d AS purchase_date, CAST(cents AS DOUBLE) / 100 AS paid_total FROM po
