-- Lines of each seller that were handed over or delivered late.
WITH o AS (
    SELECT order_id, max(order_delivered_carrier_date) AS carrier, max(order_delivered_customer_date) AS customer,
           max(order_estimated_delivery_date) AS estimated
    FROM order_headers WHERE order_id IS NOT NULL GROUP BY order_id),
c AS (
    SELECT l.seller_id, count(*) AS lines, count(carrier) AS handed_over,
           count(*) FILTER (WHERE carrier > l.shipping_limit_date) AS late_handover,
           count(customer) AS delivered,
           count(*) FILTER (WHERE CAST(customer AS DATE) > CAST(estimated AS DATE)) AS late_delivery
    FROM order_lines l LEFT JOIN o ON o.order_id = l.order_id GROUP BY l.seller_id)
SELECT seller_id, lines, handed_over, late_handover,
       CAST(late_handover AS DOUBLE) / nullif(handed_over, 0) AS late_handover_share,
       delivered, late_delivery, CAST(late_delivery AS DOUBLE) / nullif(delivered, 0) AS late_delivery_share
FROM c
