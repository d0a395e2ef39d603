-- uses: parcels, stg_reviews
WITH purchases AS (
    SELECT order_id, seller_id, min(order_purchase_timestamp) AS purchased_at
    FROM parcels
    JOIN market_orders USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL
    GROUP BY ALL
),
ratings AS (
    SELECT seller_id AS rated, review_score, review_answer_timestamp AS answered
    FROM parcels
    JOIN stg_reviews USING (order_id)
    WHERE review_score BETWEEN 1 AND 5
)
SELECT
    purchases.*,
    count(review_score) AS prior_reviews,
    avg(review_score) AS prior_avg_score,
    avg(review_score) FILTER (answered >= purchased_at - INTERVAL 90 DAY) AS recent_avg_score
FROM purchases
LEFT JOIN ratings ON rated = seller_id AND answered < purchased_at
GROUP BY ALL
