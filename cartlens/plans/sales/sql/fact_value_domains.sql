-- uses: order_line_facts
SELECT DISTINCT column_name, column_value
FROM order_line_facts
UNPIVOT INCLUDE NULLS (
    column_value FOR column_name IN (order_status, payment_type, product_category_name)
)
