-- Total paid per order over all of its payment rows (exact cents).
SELECT order_id, CAST(COALESCE(SUM(CAST(round(payment_value * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS paid_total
FROM order_payments GROUP BY order_id
