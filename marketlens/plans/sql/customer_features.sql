-- Eight history features per person (as of today).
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
win AS (SELECT rf.* FROM rf, lim WHERE rf.d > lim.cutoff),
hp AS (
    SELECT customer_unique_id, sum(cents) AS cents, avg(CAST(review_score AS DOUBLE)) AS avg_review,
           min(d) AS first_d, max(d) AS last_d, count(*) AS freq
    FROM hist GROUP BY customer_unique_id),
loc AS (
    SELECT customer_unique_id, order_id AS last_order_id, customer_city, customer_state
    FROM (SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY d DESC, order_id DESC) AS rn
          FROM hist) WHERE rn = 1),
city_codes AS (
    SELECT customer_city AS v, CAST(dense_rank() OVER (ORDER BY customer_city) - 1 AS BIGINT) AS code
    FROM (SELECT DISTINCT customer_city FROM loc WHERE customer_city IS NOT NULL)),
state_codes AS (
    SELECT customer_state AS v, CAST(dense_rank() OVER (ORDER BY customer_state) - 1 AS BIGINT) AS code
    FROM (SELECT DISTINCT customer_state FROM loc WHERE customer_state IS NOT NULL)),
wsum AS (SELECT customer_unique_id, sum(cents) AS cents FROM win GROUP BY customer_unique_id),
feat AS (
    SELECT hp.customer_unique_id,
           CAST(hp.cents AS DOUBLE) / 100 AS total_amount,
           hp.avg_review,
           CAST(date_diff('day', hp.first_d, current_date) AS BIGINT) AS diff_first_today,
           CAST(date_diff('day', hp.first_d, hp.last_d) AS BIGINT) AS diff_first_last,
           CAST(date_diff('day', hp.last_d, (SELECT max(d) FROM hist)) AS DOUBLE) / 30.436875 AS recency,
           CAST(hp.freq AS BIGINT) AS frequency,
           cc.code AS customer_city,
           sc.code AS customer_state,
           CAST(CASE WHEN COALESCE(w.cents, 0) > 0 THEN 1 ELSE 0 END AS INTEGER) AS purchased,
           CASE WHEN CAST('0x' || substr(md5('31:' || hp.customer_unique_id), 1, 8) AS UBIGINT) % 100 < 20
                THEN 'test' ELSE 'train' END AS split
    FROM hp
    JOIN loc ON loc.customer_unique_id = hp.customer_unique_id
    LEFT JOIN city_codes cc ON cc.v = loc.customer_city
    LEFT JOIN state_codes sc ON sc.v = loc.customer_state
    LEFT JOIN wsum w ON w.customer_unique_id = hp.customer_unique_id)
SELECT customer_unique_id, total_amount, avg_review, diff_first_today, diff_first_last, recency,
       frequency, customer_city, customer_state
FROM feat
