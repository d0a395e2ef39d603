-- uses: delivered_lines, order_scores
SELECT
    category,
    CASE
        WHEN delay_days <= 0 THEN 'ahead of time delivery'
        WHEN delay_days <= 7 THEN 'delay 1-6 days'
        ELSE 'delay >= 7 days'
    END AS delivery_status,
    count(*) AS order_count,
    count(score) AS scored_orders,
    count(*) FILTER (score <= 2) AS low_score_orders,
    avg(score) AS avg_review_score
FROM (SELECT DISTINCT order_id, category, delay_days FROM delivered_lines)
LEFT JOIN order_scores USING (order_id)
GROUP BY ALL
