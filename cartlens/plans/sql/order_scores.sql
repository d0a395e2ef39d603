-- The lowest valid score of each reviewed order.
-- uses: stg_reviews
SELECT order_id, min(review_score) AS score
FROM stg_reviews
WHERE review_score BETWEEN 1 AND 5
GROUP BY order_id
