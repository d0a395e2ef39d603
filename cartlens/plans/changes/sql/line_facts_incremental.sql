-- uses: updated_orders AS market_orders, order_line_facts
SELECT * FROM order_line_facts
