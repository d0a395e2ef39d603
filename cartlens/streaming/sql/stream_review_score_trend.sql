-- uses: review_answers
SELECT
    window_start,
    window_start + 28 AS window_end,
    count(*) AS review_count,
    count(*) FILTER (score <= 2) AS low_count,
    avg(score) AS avg_review_score
FROM (
    SELECT
        score,
        answered_at::DATE - dayofweek(answered_at)::INT - unnest([0, 7, 14, 21]) AS window_start
    FROM review_answers
)
GROUP BY window_start
