-- Final per-seller fact rows, price sum, mean review and raw dispatch-day sums.
WITH sf AS (
    SELECT l.seller_id, l.price, r.review_score,
           date_diff('day', CAST(h.order_purchase_timestamp AS DATE),
                     CAST(h.order_delivered_carrier_date AS DATE)) AS days
    FROM order_lines l
    JOIN order_headers h ON l.order_id = h.order_id
    JOIN order_reviews r ON l.order_id = r.order_id)
SELECT seller_id, CAST(count(*) AS BIGINT) AS fact_rows,
       CAST(sum(CAST(round(price * 100) AS BIGINT)) AS DOUBLE) / 100 AS price_sum,
       avg(CAST(review_score AS DOUBLE)) AS review_mean,
       CAST(count(days) AS BIGINT) AS days_known,
       CAST(COALESCE(sum(days), 0) AS BIGINT) AS days_sum
FROM sf GROUP BY seller_id
