-- Purchase labels for 90, 180 and 365 day windows.
WITH paid AS (
    SELECT order_id, COALESCE(SUM(CAST(round(payment_value * 100) AS BIGINT)), 0) AS cents
    FROM order_payments GROUP BY order_id),
po AS (
    SELECT h.order_id, a.customer_unique_id, a.customer_city, a.customer_state,
           CAST(h.order_purchase_timestamp AS DATE) AS d, p.cents
    FROM order_headers h
    JOIN buyer_accounts a ON h.customer_id = a.customer_id
    JOIN paid p ON h.order_id = p.order_id),
rf AS (SELECT po.customer_unique_id, po.d, po.cents FROM po JOIN order_reviews r ON r.order_id = po.order_id),
ws AS (SELECT * FROM (VALUES (90), (180), (365)) t(window_days)),
persons AS (SELECT DISTINCT customer_unique_id FROM rf),
w AS (
    SELECT ws.window_days, rf.customer_unique_id, sum(rf.cents) AS cents
    FROM rf, ws WHERE rf.d > (SELECT max(d) FROM rf) - ws.window_days
    GROUP BY ws.window_days, rf.customer_unique_id)
SELECT CAST(ws.window_days AS INTEGER) AS window_days, p.customer_unique_id,
       CAST(COALESCE(w.cents, 0) AS DOUBLE) / 100 AS payment_value,
       CAST(CASE WHEN COALESCE(w.cents, 0) > 0 THEN 1 ELSE 0 END AS INTEGER) AS purchased
FROM persons p CROSS JOIN ws
LEFT JOIN w ON w.customer_unique_id = p.customer_unique_id AND w.window_days = ws.window_days
