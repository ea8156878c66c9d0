-- Whole customer job: the written RFM scores per person.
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
cuts AS (
    SELECT quantile_cont(CAST(Recency AS DOUBLE), [0.25, 0.5, 0.75]) AS rc,
           quantile_cont(CAST(Frequency AS DOUBLE), [0.25, 0.5, 0.75]) AS fc,
           quantile_cont(Monetary, [0.25, 0.5, 0.75]) AS mc
    FROM rfm),
scored AS (
    SELECT rfm.*,
           CAST(CASE WHEN Recency <= rc[1] THEN 4 WHEN Recency <= rc[2] THEN 3 WHEN Recency <= rc[3] THEN 2 ELSE 1 END AS INTEGER) AS R_Quartile,
           CAST(CASE WHEN Frequency <= fc[1] THEN 1 WHEN Frequency <= fc[2] THEN 2 WHEN Frequency <= fc[3] THEN 3 ELSE 4 END AS INTEGER) AS F_Quartile,
           CAST(CASE WHEN Monetary <= mc[1] THEN 1 WHEN Monetary <= mc[2] THEN 2 WHEN Monetary <= mc[3] THEN 3 ELSE 4 END AS INTEGER) AS M_Quartile
    FROM rfm, cuts),
seg AS (
    SELECT *, CAST(R_Quartile AS VARCHAR) || CAST(F_Quartile AS VARCHAR) || CAST(M_Quartile AS VARCHAR) AS RFMScore
    FROM scored)
SELECT Cust_unique_Id, Recency, Frequency, Monetary, R_Quartile, F_Quartile, M_Quartile, RFMScore FROM seg
