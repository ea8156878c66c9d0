-- Active persons and spend of each first-purchase cohort in every later month.
WITH paid AS (
    SELECT order_id, COALESCE(SUM(CAST(round(payment_value * 100) AS BIGINT)), 0) AS cents
    FROM order_payments GROUP BY order_id),
po AS (
    SELECT a.customer_unique_id AS person, CAST(date_trunc('month', h.order_purchase_timestamp) AS DATE) AS month, p.cents
    FROM order_headers h
    JOIN buyer_accounts a ON h.customer_id = a.customer_id
    JOIN paid p ON h.order_id = p.order_id),
f AS (SELECT person, min(month) AS cohort_month FROM po GROUP BY person),
c AS (SELECT cohort_month, count(*) AS cohort_persons FROM f GROUP BY cohort_month),
grid AS (
    SELECT cohort_month, cohort_persons,
           unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max(month) FROM po)))) AS month_offset
    FROM c),
act AS (
    SELECT f.cohort_month, date_diff('month', f.cohort_month, po.month) AS month_offset,
           count(DISTINCT po.person) AS persons, sum(po.cents) AS cents
    FROM po JOIN f ON f.person IS NOT DISTINCT FROM po.person GROUP BY 1, 2)
SELECT g.cohort_month, CAST(g.month_offset AS INTEGER) AS month_offset, g.cohort_persons,
       COALESCE(act.persons, 0) AS active_persons, COALESCE(act.persons, 0) / CAST(g.cohort_persons AS DOUBLE) AS retention,
       CAST(COALESCE(act.cents, 0) AS DOUBLE) / 100 AS spend
FROM grid g LEFT JOIN act ON act.cohort_month = g.cohort_month AND act.month_offset = g.month_offset
