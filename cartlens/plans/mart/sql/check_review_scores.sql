-- uses: stg_reviews
SELECT review_id, order_id, review_score FROM stg_reviews WHERE review_score NOT BETWEEN 1 AND 5
