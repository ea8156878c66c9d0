-- Equal-width histograms of the RFM metrics.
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
    FROM per),
st AS (
    SELECT 'Recency' AS metric, count(x) AS n, min(x) AS lo, max(x) AS hi,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
    FROM (SELECT CAST(Recency AS DOUBLE) AS x FROM rfm)
    UNION ALL
    SELECT 'Frequency' AS metric, count(x) AS n, min(x) AS lo, max(x) AS hi,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
    FROM (SELECT CAST(Frequency AS DOUBLE) AS x FROM rfm)
    UNION ALL
    SELECT 'Monetary' AS metric, count(x) AS n, min(x) AS lo, max(x) AS hi,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
    FROM (SELECT CAST(Monetary AS DOUBLE) AS x FROM rfm)),
kk AS (
    SELECT *, CAST(CASE WHEN hi = lo THEN 1
                        ELSE greatest(least(CASE WHEN q3 - q1 > 0
                                                 THEN ceil((hi - lo) / (2.0 * (q3 - q1) * pow(CAST(n AS DOUBLE), -1.0 / 3.0)))
                                                 ELSE floor(sqrt(CAST(n AS DOUBLE))) END, 50), 1) END AS INTEGER) AS k
    FROM st WHERE n > 0),
bins AS (SELECT metric, lo, hi, k, CAST(unnest(range(0, k)) AS INTEGER) AS bin FROM kk),
vals AS (
    SELECT 'Recency' AS metric, CAST(Recency AS DOUBLE) AS x FROM rfm
    UNION ALL
    SELECT 'Frequency' AS metric, CAST(Frequency AS DOUBLE) AS x FROM rfm
    UNION ALL
    SELECT 'Monetary' AS metric, CAST(Monetary AS DOUBLE) AS x FROM rfm),
binned AS (
    SELECT v.metric,
           CAST(CASE WHEN kk.hi = kk.lo THEN 0
                     ELSE least(floor((v.x - kk.lo) * kk.k / (kk.hi - kk.lo)), kk.k - 1)
                          + CASE WHEN least(floor((v.x - kk.lo) * kk.k / (kk.hi - kk.lo)), kk.k - 1) < kk.k - 1 AND v.x >= kk.lo + (least(floor((v.x - kk.lo) * kk.k / (kk.hi - kk.lo)), kk.k - 1) + 1) * ((kk.hi - kk.lo) / kk.k) THEN 1
                                 WHEN least(floor((v.x - kk.lo) * kk.k / (kk.hi - kk.lo)), kk.k - 1) > 0 AND v.x < kk.lo + least(floor((v.x - kk.lo) * kk.k / (kk.hi - kk.lo)), kk.k - 1) * ((kk.hi - kk.lo) / kk.k) THEN -1 ELSE 0 END END AS INTEGER) AS bin
    FROM vals v JOIN kk ON v.metric = kk.metric WHERE v.x IS NOT NULL),
counts AS (SELECT metric, bin, count(*) AS c FROM binned GROUP BY metric, bin)
SELECT b.metric, b.bin,
       b.lo + b.bin * ((b.hi - b.lo) / b.k) AS bin_low,
       CASE WHEN b.bin = b.k - 1 THEN b.hi ELSE b.lo + (b.bin + 1) * ((b.hi - b.lo) / b.k) END AS bin_high,
       CAST(COALESCE(c.c, 0) AS BIGINT) AS rows
FROM bins b LEFT JOIN counts c ON b.metric = c.metric AND b.bin = c.bin
