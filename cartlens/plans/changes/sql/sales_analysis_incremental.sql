-- uses: updated_orders AS market_orders, sales_analysis
SELECT * FROM sales_analysis
