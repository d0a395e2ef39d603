-- uses: delivered_orders, order_scores, customer_profiles
SELECT
    dimension,
    label,
    count(*) AS order_count,
    avg(score) AS avg_review_score,
    nullif(round(corr(score, delivery_days), 6), 'NaN') AS days_correlation,
    nullif(round(corr(score, delay_days), 6), 'NaN') AS delay_correlation
FROM (
    SELECT
        *,
        unnest(['all', 'month', 'state']) AS dimension,
        unnest(['All', strftime(purchased, '%Y-%m'), coalesce(home_state, 'N/A')]) AS label
    FROM delivered_orders
    JOIN order_scores USING (order_id)
    LEFT JOIN customer_profiles USING (customer_id)
    WHERE delivery_days + delay_days IS NOT NULL
)
GROUP BY ALL
