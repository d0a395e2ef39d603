-- Each answer that has a time and a clean score, once.
SELECT DISTINCT
    review_id, order_id, review_score::BIGINT AS score, review_answer_timestamp AS answered_at
FROM order_reviews
WHERE review_score IN ('1', '2', '3', '4', '5') AND review_answer_timestamp IS NOT NULL
