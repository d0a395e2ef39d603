-- uses: delivered_orders, order_scores
WITH limits AS (
    SELECT order_id, max(shipping_limit_date) AS shipping_limit FROM order_items GROUP BY order_id
)
SELECT
    purchase_month AS month_end_date,
    CASE
        WHEN delay_days <= 0 THEN 'on time'
        WHEN handed_over > shipping_limit THEN 'seller'
        WHEN handed_over <= shipping_limit THEN 'carrier'
        ELSE 'unknown'
    END AS cause,
    count(*) AS order_count,
    avg(delay_days) AS avg_delay_days,
    avg(score) AS avg_review_score,
    count(*) / sum(count(*)) OVER (PARTITION BY purchase_month) AS order_share
FROM delivered_orders
LEFT JOIN limits USING (order_id)
LEFT JOIN order_scores USING (order_id)
WHERE purchased IS NOT NULL AND delay_days IS NOT NULL
GROUP BY purchase_month, cause
