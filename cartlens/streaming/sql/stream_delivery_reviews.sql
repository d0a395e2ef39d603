-- uses: review_answers
SELECT
    order_id,
    review_id,
    delivered_at,
    answered_at,
    score AS review_score,
    (delivered_at::DATE - promised::DATE)::INT AS delay_days
FROM (
    SELECT DISTINCT order_id, order_delivered_customer_date, order_estimated_delivery_date
    FROM order_updates
    WHERE order_status = 'delivered' AND NOT is_deleted
) AS deliveries(order_id, delivered_at, promised)
JOIN review_answers USING (order_id)
WHERE answered_at BETWEEN delivered_at AND delivered_at + INTERVAL 30 DAY
