-- Equal-width histograms of the seller metrics.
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
    FROM kept GROUP BY seller_id),
st AS (
    SELECT 'Tot_sales' AS metric, count(x) AS n, min(x) AS lo, max(x) AS hi,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
    FROM (SELECT CAST(Tot_sales AS DOUBLE) AS x FROM sm)
    UNION ALL
    SELECT 'Tot_amount' AS metric, count(x) AS n, min(x) AS lo, max(x) AS hi,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
    FROM (SELECT CAST(Tot_amount AS DOUBLE) AS x FROM sm)
    UNION ALL
    SELECT 'Avg_review' AS metric, count(x) AS n, min(x) AS lo, max(x) AS hi,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
    FROM (SELECT CAST(Avg_review AS DOUBLE) AS x FROM sm)
    UNION ALL
    SELECT 'Avg_delivery' AS metric, count(x) AS n, min(x) AS lo, max(x) AS hi,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
    FROM (SELECT CAST(Avg_delivery AS DOUBLE) AS x FROM sm)),
kk AS (
    SELECT *, CAST(CASE WHEN hi = lo THEN 1
                        ELSE greatest(least(CASE WHEN q3 - q1 > 0
                                                 THEN ceil((hi - lo) / (2.0 * (q3 - q1) * pow(CAST(n AS DOUBLE), -1.0 / 3.0)))
                                                 ELSE floor(sqrt(CAST(n AS DOUBLE))) END, 50), 1) END AS INTEGER) AS k
    FROM st WHERE n > 0),
bins AS (SELECT metric, lo, hi, k, CAST(unnest(range(0, k)) AS INTEGER) AS bin FROM kk),
vals AS (
    SELECT 'Tot_sales' AS metric, CAST(Tot_sales AS DOUBLE) AS x FROM sm
    UNION ALL
    SELECT 'Tot_amount' AS metric, CAST(Tot_amount AS DOUBLE) AS x FROM sm
    UNION ALL
    SELECT 'Avg_review' AS metric, CAST(Avg_review AS DOUBLE) AS x FROM sm
    UNION ALL
    SELECT 'Avg_delivery' AS metric, CAST(Avg_delivery AS DOUBLE) AS x FROM sm),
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
