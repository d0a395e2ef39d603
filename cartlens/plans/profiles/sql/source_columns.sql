-- The name and type of every column of the sales source tables.
SELECT 'market_orders' AS table_name, column_name, column_type FROM (DESCRIBE market_orders)
UNION ALL SELECT 'order_items', column_name, column_type FROM (DESCRIBE order_items)
UNION ALL SELECT 'order_payments', column_name, column_type FROM (DESCRIBE order_payments)
UNION ALL SELECT 'products', column_name, column_type FROM (DESCRIBE products)
UNION ALL SELECT 'category_names', column_name, column_type FROM (DESCRIBE category_names)
