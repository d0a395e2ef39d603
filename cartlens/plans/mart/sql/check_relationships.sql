-- uses: checked_values, dim_states
SELECT model, column_name, key_value, count(*) AS row_count
FROM checked_values
WHERE key_value IS NOT NULL
    AND NOT CASE model || '.' || column_name
        WHEN 'stg_reviews.order_id' THEN EXISTS (FROM market_orders WHERE order_id = key_value)
        WHEN 'stg_orders.customer_id' THEN EXISTS (FROM customers WHERE customer_id = key_value)
        WHEN 'stg_customers.customer_state' THEN EXISTS (FROM dim_states WHERE iso_code = key_value)
    END
GROUP BY ALL
