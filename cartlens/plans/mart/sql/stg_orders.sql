SELECT DISTINCT
    order_id,
    customer_id,
    order_status,
    order_purchase_timestamp::DATE AS order_purchase_date,
    * EXCLUDE (order_id, customer_id, order_status)
FROM market_orders
