WITH survivors AS (
    SELECT DISTINCT ON (review_id, order_id)
        *,
        try_cast(regexp_extract(review_score, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT) AS score
    FROM order_reviews
    ORDER BY
        review_score NULLS LAST, review_creation_date NULLS LAST, review_answer_timestamp NULLS LAST
)
SELECT
    review_id,
    order_id,
    score AS review_score,
    if(
        score BETWEEN 1 AND 5,
        ['Very Dissatisfied', 'Dissatisfied', 'Neutral', 'Satisfied', 'Very Satisfied'][score],
        'no review'
    ) AS review_score_desc,
    review_creation_date,
    review_answer_timestamp
FROM survivors
