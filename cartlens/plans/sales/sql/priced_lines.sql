SELECT *, price + freight_value AS total_price FROM order_items
