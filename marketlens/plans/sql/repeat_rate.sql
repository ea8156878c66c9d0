-- Share of persons with more than one paid order row.
WITH paid AS (
    SELECT order_id, COALESCE(SUM(CAST(round(payment_value * 100) AS BIGINT)), 0) AS cents
    FROM order_payments GROUP BY order_id),
po AS (
    SELECT h.order_id, a.customer_unique_id, a.customer_city, a.customer_state,
           CAST(h.order_purchase_timestamp AS DATE) AS d, p.cents
    FROM order_headers h
    JOIN buyer_accounts a ON h.customer_id = a.customer_id
    JOIN paid p ON h.order_id = p.order_id),
per AS (
    SELECT customer_unique_id, max(d) AS last_d, count(*) AS freq, sum(cents) AS cents
    FROM po GROUP BY customer_unique_id),
rfm AS (
    SELECT customer_unique_id AS Cust_unique_Id,
           CAST(date_diff('day', last_d, (SELECT max(last_d) FROM per)) AS BIGINT) AS Recency,
           CAST(freq AS BIGINT) AS Frequency,
           CAST(cents AS DOUBLE) / 100 AS Monetary
    FROM per)
SELECT CAST(count(*) AS BIGINT) AS persons,
       CAST(count(*) FILTER (WHERE Frequency > 1) AS BIGINT) AS repeat_persons,
       100.0 * CAST(count(*) FILTER (WHERE Frequency > 1) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0) AS repeat_rate
FROM rfm
