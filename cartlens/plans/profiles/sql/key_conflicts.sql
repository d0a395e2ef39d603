-- uses: source_columns
WITH intended_keys(table_name, key_columns) AS (
    VALUES
        ('market_orders', ['order_id']),
        ('order_items', ['order_id', 'order_item_id']),
        ('order_payments', ['order_id', 'payment_sequential']),
        ('products', ['product_id']),
        ('category_names', ['product_category_name'])
),
records(table_name, fields) AS (
    SELECT 'market_orders', to_json(t) FROM market_orders AS t
    UNION ALL SELECT 'order_items', to_json(t) FROM order_items AS t
    UNION ALL SELECT 'order_payments', to_json(t) FROM order_payments AS t
    UNION ALL SELECT 'products', to_json(t) FROM products AS t
    UNION ALL SELECT 'category_names', to_json(t) FROM category_names AS t
),
verdicts AS (
    SELECT
        table_name,
        column_name,
        [json_extract_string(fields, part) FOR part IN key_columns] AS key,
        count(*) AS row_count,
        count(DISTINCT [json_extract_string(fields, column_name)]) AS versions
    FROM source_columns
    JOIN intended_keys USING (table_name)
    LEFT JOIN records USING (table_name)
    WHERE NOT list_contains(key_columns, column_name)
    GROUP BY ALL
)
SELECT
    table_name,
    column_name,
    count(*) FILTER (is_whole) AS key_count,
    count(*) FILTER (is_whole AND row_count > 1) AS repeated_keys,
    count(*) FILTER (is_whole AND versions > 1) AS conflicting_keys
FROM (SELECT *, list_count(key) = len(key) AS is_whole FROM verdicts)
GROUP BY table_name, column_name
