-- uses: landed_rows
SELECT
    file_id,
    v[1] AS review_id,
    v[2] AS order_id,
    v[3] AS review_score,
    v[4] AS review_comment_title,
    v[5] AS review_comment_message,
    v[6]::TIMESTAMP AS review_creation_date,
    v[7]::TIMESTAMP AS review_answer_timestamp
FROM landed_rows
WHERE table_name = 'order_reviews'
