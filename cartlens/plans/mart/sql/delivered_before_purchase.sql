SELECT order_id, order_purchase_timestamp, order_delivered_customer_date
FROM (SELECT DISTINCT * FROM market_orders)
WHERE order_purchase_timestamp > order_delivered_customer_date
