-- uses: reviewed_deliveries
SELECT
    month_end_date,
    review_score_desc,
    delivery_status,
    count(*) AS number_of_orders,
    sign(sum(score)) * ((200 * abs(sum(score)) + count(score)) // (2 * count(score))) / 100
        AS avg_review_score
FROM (
    SELECT
        month_end_date,
        unnest(['All', review_score_desc, 'All']) AS review_score_desc,
        unnest(['All', 'All', delivery_status]) AS delivery_status,
        review_score AS score
    FROM reviewed_deliveries
)
GROUP BY ALL
