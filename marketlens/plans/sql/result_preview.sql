-- First five keys of customer scores, seller scorecard and purchase labels.
WITH paid AS (
    SELECT order_id, COALESCE(SUM(CAST(round(payment_value * 100) AS BIGINT)), 0) AS cents
    FROM order_payments GROUP BY order_id),
po AS (
    SELECT h.order_id, a.customer_unique_id, a.customer_city, a.customer_state,
           CAST(h.order_purchase_timestamp AS DATE) AS d, p.cents
    FROM order_headers h
    JOIN buyer_accounts a ON h.customer_id = a.customer_id
    JOIN paid p ON h.order_id = p.order_id),
rkeys AS (SELECT DISTINCT customer_unique_id AS k FROM po),
sf AS (
    SELECT l.seller_id,
           date_diff('day', CAST(h.order_purchase_timestamp AS DATE),
                     CAST(h.order_delivered_carrier_date AS DATE)) AS days
    FROM order_lines l
    JOIN order_headers h ON l.order_id = h.order_id
    JOIN order_reviews r ON l.order_id = r.order_id),
skeys AS (
    SELECT DISTINCT seller_id AS k FROM sf
    WHERE COALESCE(CAST(days AS DOUBLE), (SELECT avg(CAST(days AS DOUBLE)) FROM sf)) >= 0),
lkeys AS (SELECT DISTINCT po.customer_unique_id AS k FROM po JOIN order_reviews r ON r.order_id = po.order_id)
SELECT * FROM (
    SELECT 'rfm_segmentation' AS result, CAST(row_number() OVER (ORDER BY k) AS INTEGER) AS position, k AS key_value FROM rkeys
    UNION ALL
    SELECT 'seller_scorecard', CAST(row_number() OVER (ORDER BY k) AS INTEGER), k FROM skeys
    UNION ALL
    SELECT 'purchase_labels', CAST(row_number() OVER (ORDER BY k) AS INTEGER), k FROM lkeys)
WHERE position <= 5
