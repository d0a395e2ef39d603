WITH comments AS (
    SELECT DISTINCT
        review_id, order_id, review_score::INT AS score, review_comment_message AS message
    FROM order_reviews
    WHERE review_score IN ('1', '2', '3', '4', '5') AND review_comment_message IS NOT NULL
)
SELECT
    term,
    count(*) AS review_count,
    count(*) FILTER (score <= 2) AS low_count,
    avg(score) AS avg_score,
    low_count / review_count / (SELECT nullif(avg((score <= 2)::INT), 0) FROM comments) AS lift
FROM (
    SELECT
        score,
        unnest(list_distinct(regexp_extract_all(lower(nfc_normalize(message)), '\p{L}+'))) AS term
    FROM comments
)
GROUP BY term
HAVING review_count >= 5
