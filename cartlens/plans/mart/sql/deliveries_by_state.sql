-- uses: fct_reviews, stg_customers, dim_states
SELECT
    order_id, month_end_date, customer_id, 'Brazil' AS country, dim_states.*,
    order_delivered_customer_date::DATE - order_purchase_date AS delivery_length_days
FROM fct_reviews
JOIN stg_customers USING (customer_id)
JOIN dim_states ON iso_code = customer_state
