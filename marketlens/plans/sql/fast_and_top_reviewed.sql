-- Sellers both highest reviewed and fastest delivering.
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
scuts AS (
    SELECT quantile_cont(CAST(Tot_sales AS DOUBLE), [0.25, 0.5, 0.75]) AS sc,
           quantile_cont(Tot_amount, [0.25, 0.5, 0.75]) AS ac,
           quantile_cont(Avg_review, [0.25, 0.5, 0.75]) AS rc,
           quantile_cont(Avg_delivery, [0.25, 0.5, 0.75]) AS dc
    FROM sm),
card AS (
    SELECT sm.*,
           CAST(CASE WHEN Tot_sales <= sc[1] THEN 1 WHEN Tot_sales <= sc[2] THEN 2 WHEN Tot_sales <= sc[3] THEN 3 ELSE 4 END AS INTEGER) AS Tot_sales_Quartile,
           CAST(CASE WHEN Avg_review <= rc[1] THEN 1 WHEN Avg_review <= rc[2] THEN 2 WHEN Avg_review <= rc[3] THEN 3 ELSE 4 END AS INTEGER) AS Avg_review_Quartile,
           CAST(CASE WHEN Tot_amount <= ac[1] THEN 1 WHEN Tot_amount <= ac[2] THEN 2 WHEN Tot_amount <= ac[3] THEN 3 ELSE 4 END AS INTEGER) AS Tot_amount_Quartile,
           CAST(CASE WHEN Avg_delivery <= dc[1] THEN 4 WHEN Avg_delivery <= dc[2] THEN 3 WHEN Avg_delivery <= dc[3] THEN 2 ELSE 1 END AS INTEGER) AS Avg_delivery_Quartile
    FROM sm, scuts),
scard AS (
    SELECT *, CAST(Tot_sales_Quartile AS VARCHAR) || CAST(Tot_amount_Quartile AS VARCHAR)
              || CAST(Avg_review_Quartile AS VARCHAR) || CAST(Avg_delivery_Quartile AS VARCHAR) AS SellerScore
    FROM card)
SELECT CAST(count(DISTINCT seller_id) AS BIGINT) AS sellers FROM scard
WHERE Avg_review_Quartile = 4 AND Avg_delivery_Quartile = 4
