-- uses: source_columns
SELECT table_name, row_count, count(*)::INT AS column_count
FROM (
    SELECT 'market_orders' AS table_name, count(*) AS row_count FROM market_orders
    UNION ALL SELECT 'order_items', count(*) FROM order_items
    UNION ALL SELECT 'order_payments', count(*) FROM order_payments
    UNION ALL SELECT 'products', count(*) FROM products
    UNION ALL SELECT 'category_names', count(*) FROM category_names
)
JOIN source_columns USING (table_name)
GROUP BY ALL
