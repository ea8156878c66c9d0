-- Final state of the payments stream: paid total and row count per order.
SELECT order_id,
       CAST(COALESCE(SUM(CAST(round(payment_value * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS paid_total,
       CAST(count(*) AS BIGINT) AS payment_rows
FROM order_payments GROUP BY order_id
