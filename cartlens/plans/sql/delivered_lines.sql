-- The distinct lines of delivered orders, with their category and their amounts in cents.
-- uses: delivered_orders, product_categories
SELECT
    * REPLACE (coalesce(category, 'N/A') AS category),
    round(coalesce(price, 0) * 100)::BIGINT AS price_cents,
    round(coalesce(freight_value, 0) * 100)::BIGINT AS freight_cents,
    price_cents + freight_cents AS cents
FROM (SELECT DISTINCT * FROM order_items)
JOIN delivered_orders USING (order_id)
LEFT JOIN product_categories USING (product_id)
