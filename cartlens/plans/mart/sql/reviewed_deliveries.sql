-- uses: fct_reviews, stg_customers
SELECT
    customer_id,
    * EXCLUDE (customer_id),
    CASE
        WHEN order_delivered_customer_date::DATE <= order_estimated_delivery_date::DATE
            THEN 'ahead of time delivery'
        WHEN order_delivered_customer_date::DATE <= order_estimated_delivery_date::DATE + 7
            THEN 'delay 1-6 days'
        ELSE 'delay >= 7 days'
    END AS delivery_status
FROM fct_reviews
LEFT JOIN stg_customers USING (customer_id)
WHERE review_score_desc IS NOT NULL
