-- uses: delivered_order_rows, translated_products
SELECT
    reason,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    sum(round((coalesce(price, 0) + coalesce(freight_value, 0)) * 100)::BIGINT) / 100 AS total_value
FROM (
    SELECT
        *,
        CASE
            WHEN NOT EXISTS (FROM market_orders WHERE order_id = line.order_id)
                THEN 'unknown_order'
            WHEN NOT EXISTS (FROM delivered_order_rows WHERE order_id = line.order_id)
                THEN 'not_delivered'
            WHEN NOT EXISTS (FROM products WHERE product_id = line.product_id)
                THEN 'unknown_product'
            WHEN NOT EXISTS (
                FROM products
                WHERE product_id = line.product_id AND product_category_name IS NOT NULL
            ) THEN 'no_category'
            WHEN NOT EXISTS (FROM translated_products WHERE product_id = line.product_id)
                THEN 'untranslated'
            WHEN NOT EXISTS (FROM order_payments WHERE order_id = line.order_id)
                THEN 'no_payment'
            ELSE 'kept'
        END AS reason
    FROM order_items AS line
)
GROUP BY reason
