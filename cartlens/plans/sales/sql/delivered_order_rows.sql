SELECT * FROM market_orders WHERE order_status = 'delivered'
