-- Summary statistics of the RFM metrics.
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
SELECT 'Recency' AS metric, CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM (SELECT CAST(Recency AS DOUBLE) AS x FROM rfm)
UNION ALL
SELECT 'Frequency' AS metric, CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM (SELECT CAST(Frequency AS DOUBLE) AS x FROM rfm)
UNION ALL
SELECT 'Monetary' AS metric, CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM (SELECT CAST(Monetary AS DOUBLE) AS x FROM rfm)
