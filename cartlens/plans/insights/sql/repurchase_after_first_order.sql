-- uses: buyer_orders, order_scores
WITH purchases AS (
    SELECT *, purchased::DATE AS day, min(purchased::DATE) OVER (PARTITION BY buyer) AS first_day
    FROM buyer_orders
    LEFT JOIN order_scores USING (order_id)
),
buyers AS (
    SELECT
        first_day,
        max(delay_days) FILTER (day = first_day) AS delay,
        min(score) FILTER (day = first_day) AS rating,
        bool_or(day - first_day BETWEEN 1 AND 180) AS came_back
    FROM purchases
    GROUP BY buyer, first_day
)
SELECT
    CASE
        WHEN delay <= 0 THEN 'ahead of time delivery'
        WHEN delay <= 7 THEN 'delay 1-6 days'
        ELSE 'delay >= 7 days'
    END AS delivery_status,
    coalesce(
        ['Very Dissatisfied', 'Dissatisfied', 'Neutral', 'Satisfied', 'Very Satisfied'][rating],
        'no review'
    ) AS review_score_desc,
    count(*) AS buyer_count,
    count(*) FILTER (came_back) AS returning_buyers,
    returning_buyers / buyer_count AS repurchase_rate
FROM buyers
WHERE first_day + 180 <= (SELECT max(first_day) FROM buyers)
GROUP BY 1, 2
