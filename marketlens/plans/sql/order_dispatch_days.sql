-- Days from purchase to carrier hand-over per order header row.
SELECT order_id, CAST(order_purchase_timestamp AS DATE) AS purchase_date,
       CAST(order_delivered_carrier_date AS DATE) AS carrier_date,
       CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_carrier_date AS DATE)) AS INTEGER) AS dispatch_days
FROM order_headers
