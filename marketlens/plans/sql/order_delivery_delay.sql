-- Delivered orders: delay against the estimate, own reviews, and reviews of all orders with that delay.
WITH o AS (
    SELECT order_id, max(order_delivered_customer_date) AS delivered, max(order_estimated_delivery_date) AS estimated
    FROM order_headers WHERE order_id IS NOT NULL GROUP BY order_id),
d AS (
    SELECT order_id, CAST(date_diff('day', CAST(estimated AS DATE), CAST(delivered AS DATE)) AS INTEGER) AS delay_days
    FROM o WHERE delivered IS NOT NULL),
r AS (SELECT order_id, review_id, max(review_score) AS score FROM order_reviews GROUP BY order_id, review_id),
dr AS (SELECT d.order_id, d.delay_days, r.order_id AS reviewed, r.score FROM d LEFT JOIN r ON r.order_id = d.order_id),
at_delay AS (SELECT delay_days, avg(CAST(score AS DOUBLE)) AS m FROM dr GROUP BY delay_days)
SELECT dr.order_id, dr.delay_days, count(dr.reviewed) AS reviews, avg(CAST(dr.score AS DOUBLE)) AS avg_review,
       any_value(a.m) AS avg_review_at_delay
FROM dr LEFT JOIN at_delay a ON a.delay_days IS NOT DISTINCT FROM dr.delay_days
GROUP BY dr.order_id, dr.delay_days
