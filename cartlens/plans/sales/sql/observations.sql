-- uses: order_line_facts
SELECT
    week_end_date AS observation_week, product_category_name AS category, seller_id, customer_id,
    delivery_time_in_days, order_id, order_item_id, freight_value, total_price, payment_type, price
FROM order_line_facts
