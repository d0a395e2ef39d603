SELECT DISTINCT
    update_id,
    order_id,
    changed_at,
    CASE
        WHEN customer_id IS NULL THEN 'null_customer'
        WHEN NOT EXISTS (FROM customers WHERE customer_id = order_updates.customer_id)
            THEN 'unknown_customer'
        WHEN order_purchase_timestamp > order_delivered_customer_date
            THEN 'delivered_before_purchase'
        ELSE 'ok'
    END AS verdict
FROM order_updates
