-- Share of customers who bought again within so many days (Kaplan-Meier).
WITH po AS (
    SELECT DISTINCT a.customer_unique_id AS person, CAST(h.order_purchase_timestamp AS DATE) AS d
    FROM order_headers h
    JOIN buyer_accounts a ON h.customer_id = a.customer_id
    WHERE h.order_id IN (SELECT order_id FROM order_payments)),
n AS (SELECT person, d, row_number() OVER w AS k, lead(d) OVER w AS next_d FROM po WINDOW w AS (PARTITION BY person ORDER BY d)),
waits AS (
    SELECT date_diff('day', d, COALESCE(next_d, (SELECT max(d) FROM po))) AS wait_days, next_d IS NOT NULL AS returned
    FROM n WHERE k = 1),
days AS (
    SELECT w.wait_days, count(*) AS returned, (SELECT count(*) FROM waits o WHERE o.wait_days >= w.wait_days) AS at_risk
    FROM waits w WHERE w.returned GROUP BY w.wait_days)
SELECT CAST(wait_days AS INTEGER) AS wait_days, at_risk, returned,
       1 - product(1 - returned / CAST(at_risk AS DOUBLE)) OVER (ORDER BY wait_days) AS returned_share
FROM days
