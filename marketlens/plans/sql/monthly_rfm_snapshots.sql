-- Persons per RFM code in month-end snapshots of the paid orders.
WITH paid AS (
    SELECT order_id, COALESCE(SUM(CAST(round(payment_value * 100) AS BIGINT)), 0) AS cents
    FROM order_payments GROUP BY order_id),
po AS (
    SELECT a.customer_unique_id, CAST(h.order_purchase_timestamp AS DATE) AS d, p.cents
    FROM order_headers h
    JOIN buyer_accounts a ON h.customer_id = a.customer_id
    JOIN paid p ON h.order_id = p.order_id),
months AS (
    SELECT CAST(unnest(generate_series(CAST(date_trunc('month', min(d)) AS TIMESTAMP),
                                       CAST(date_trunc('month', max(d)) AS TIMESTAMP),
                                       INTERVAL 1 MONTH)) AS DATE) AS m
    FROM po),
snap AS (
    SELECT months.m, po.customer_unique_id, max(po.d) AS last_d, count(*) AS freq, sum(po.cents) AS cents
    FROM months JOIN po ON po.d < CAST(months.m + INTERVAL 1 MONTH AS DATE)
    GROUP BY months.m, po.customer_unique_id),
rfm AS (
    SELECT s.m, s.customer_unique_id,
           CAST(date_diff('day', s.last_d, a.anchor) AS DOUBLE) AS Recency,
           CAST(s.freq AS DOUBLE) AS Frequency, CAST(s.cents AS DOUBLE) / 100 AS Monetary
    FROM snap s JOIN (SELECT m, max(last_d) AS anchor FROM snap GROUP BY m) a ON a.m = s.m),
cuts AS (
    SELECT m, quantile_cont(Recency, [0.25, 0.5, 0.75]) AS rc,
           quantile_cont(Frequency, [0.25, 0.5, 0.75]) AS fc,
           quantile_cont(Monetary, [0.25, 0.5, 0.75]) AS mc
    FROM rfm GROUP BY m),
scored AS (
    SELECT r.m,
           CAST(CASE WHEN Recency <= rc[1] THEN 4 WHEN Recency <= rc[2] THEN 3 WHEN Recency <= rc[3] THEN 2 ELSE 1 END AS VARCHAR)
           || CAST(CASE WHEN Frequency <= fc[1] THEN 1 WHEN Frequency <= fc[2] THEN 2 WHEN Frequency <= fc[3] THEN 3 ELSE 4 END AS VARCHAR)
           || CAST(CASE WHEN Monetary <= mc[1] THEN 1 WHEN Monetary <= mc[2] THEN 2 WHEN Monetary <= mc[3] THEN 3 ELSE 4 END AS VARCHAR) AS RFMScore
    FROM rfm r JOIN cuts c ON c.m = r.m)
SELECT m AS snapshot_month, RFMScore, CAST(count(*) AS BIGINT) AS persons
FROM scored GROUP BY m, RFMScore
