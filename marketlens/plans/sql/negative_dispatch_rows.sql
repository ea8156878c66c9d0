-- Seller facts dropped for negative dispatch days.
WITH sf AS (
    SELECT l.order_id, l.seller_id, l.price, r.review_score,
           date_diff('day', CAST(h.order_purchase_timestamp AS DATE),
                     CAST(h.order_delivered_carrier_date AS DATE)) AS days
    FROM order_lines l
    JOIN order_headers h ON l.order_id = h.order_id
    JOIN order_reviews r ON l.order_id = r.order_id),
imp AS (
    SELECT order_id, seller_id, price, review_score,
           COALESCE(CAST(days AS DOUBLE), (SELECT avg(CAST(days AS DOUBLE)) FROM sf)) AS days_to_del
    FROM sf),
kept AS (SELECT * FROM imp WHERE days_to_del >= 0),
sm AS (
    SELECT seller_id, CAST(count(*) AS BIGINT) AS Tot_sales,
           CAST(sum(CAST(round(price * 100) AS BIGINT)) AS DOUBLE) / 100 AS Tot_amount,
           round(avg(CAST(review_score AS DOUBLE)), 9) AS Avg_review,
           round(avg(days_to_del), 9) AS Avg_delivery
    FROM kept GROUP BY seller_id)
SELECT order_id, seller_id, price, review_score, days_to_del FROM imp WHERE days_to_del < 0
