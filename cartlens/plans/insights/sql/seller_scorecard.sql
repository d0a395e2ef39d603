-- uses: delivered_lines, order_scores
SELECT
    seller_id,
    sum(lines)::BIGINT AS line_count,
    sum(cents) / 100 AS revenue,
    count(*) AS order_count,
    avg(delivery_days) AS avg_delivery_days,
    avg((delay_days > 0)::INT) AS late_share,
    avg(score) AS avg_review_score
FROM (
    SELECT
        seller_id, order_id, delivery_days, delay_days, count(*) AS lines, sum(price_cents) AS cents
    FROM delivered_lines
    WHERE seller_id IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN order_scores USING (order_id)
GROUP BY seller_id
