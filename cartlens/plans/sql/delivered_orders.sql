-- One row per delivered order, with the least value of each column.
SELECT
    order_id,
    min(customer_id) AS customer_id,
    min(order_purchase_timestamp) AS purchased,
    min(order_approved_at) AS approved,
    min(order_delivered_carrier_date) AS handed_over,
    min(order_delivered_customer_date) AS delivered,
    min(order_estimated_delivery_date) AS promised,
    delivered::DATE - purchased::DATE AS delivery_days,
    delivered::DATE - promised::DATE AS delay_days,
    purchased::DATE + (5 - dayofweek(purchased))::INT AS sales_week,
    last_day(purchased::DATE) AS purchase_month
FROM market_orders
WHERE order_status = 'delivered' AND order_id IS NOT NULL
GROUP BY order_id
