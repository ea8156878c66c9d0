-- Mean review score per person over history facts.
WITH paid AS (
    SELECT order_id, COALESCE(SUM(CAST(round(payment_value * 100) AS BIGINT)), 0) AS cents
    FROM order_payments GROUP BY order_id),
po AS (
    SELECT h.order_id, a.customer_unique_id, a.customer_city, a.customer_state,
           CAST(h.order_purchase_timestamp AS DATE) AS d, p.cents
    FROM order_headers h
    JOIN buyer_accounts a ON h.customer_id = a.customer_id
    JOIN paid p ON h.order_id = p.order_id),
rf AS (
    SELECT po.order_id, po.customer_unique_id, po.customer_city, po.customer_state, po.d,
           r.review_score, po.cents
    FROM po JOIN order_reviews r ON r.order_id = po.order_id),
lim AS (SELECT max(d) AS last_d, max(d) - 180 AS cutoff FROM rf),
hist AS (SELECT rf.* FROM rf, lim WHERE rf.d <= lim.cutoff),
win AS (SELECT rf.* FROM rf, lim WHERE rf.d > lim.cutoff)
SELECT customer_unique_id, avg(CAST(review_score AS DOUBLE)) AS avg_review FROM hist GROUP BY customer_unique_id
