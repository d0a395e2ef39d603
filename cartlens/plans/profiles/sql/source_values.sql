-- Every non-null value of the sales source tables, as text.
UNPIVOT (
    SELECT 'market_orders' AS table_name, COLUMNS(*)::VARCHAR FROM market_orders
    UNION ALL BY NAME SELECT 'order_items' AS table_name, COLUMNS(*)::VARCHAR FROM order_items
    UNION ALL BY NAME SELECT 'order_payments' AS table_name, COLUMNS(*)::VARCHAR FROM order_payments
    UNION ALL BY NAME SELECT 'products' AS table_name, COLUMNS(*)::VARCHAR FROM products
    UNION ALL BY NAME SELECT 'category_names' AS table_name, COLUMNS(*)::VARCHAR FROM category_names
)
ON COLUMNS(* EXCLUDE (table_name))
INTO NAME column_name VALUE written
