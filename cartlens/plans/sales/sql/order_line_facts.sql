-- uses: enriched_orders, priced_lines, translated_products
SELECT
    order_id,
    product_id,
    enriched_orders.* EXCLUDE (order_id),
    priced_lines.* EXCLUDE (order_id, product_id, shipping_limit_date),
    product_category_name_english AS product_category_name,
    order_payments.* EXCLUDE (order_id, payment_installments)
FROM priced_lines
JOIN translated_products USING (product_id)
JOIN enriched_orders USING (order_id)
JOIN order_payments USING (order_id)
