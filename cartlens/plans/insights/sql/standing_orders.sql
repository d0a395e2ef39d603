-- One row per order that was not called off, with its days and the latest purchase day of all.
SELECT
    min(customer_id) AS customer_id,
    min(order_purchase_timestamp)::DATE AS opened,
    min(order_delivered_customer_date)::DATE AS closed,
    min(order_estimated_delivery_date)::DATE AS promised,
    max(opened) OVER () AS last_purchase
FROM market_orders
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(*) FILTER (order_status IN ('canceled', 'unavailable')) = 0
