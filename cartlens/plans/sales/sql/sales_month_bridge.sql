-- uses: order_line_facts
WITH lines AS (
    SELECT
        min(month_end_date) AS bought,
        last_day(week_end_date) AS reported,
        round(coalesce(total_price, 0) * 100)::BIGINT AS cents
    FROM order_line_facts
    WHERE week_end_date IS NOT NULL AND product_category_name IS NOT NULL
    GROUP BY
        week_end_date, product_category_name, seller_id, customer_id, delivery_time_in_days,
        order_id, order_item_id, freight_value, total_price
),
entries AS (
    SELECT bought AS month, cents AS purchased, 0 AS shown, bought <> reported AS moved FROM lines
    UNION ALL
    SELECT reported, 0, cents, bought <> reported FROM lines
)
SELECT
    month AS month_end_date,
    sum(purchased) / 100 AS purchased_value,
    sum(if(moved, purchased, 0)) / 100 AS moved_out,
    sum(if(moved, shown, 0)) / 100 AS moved_in,
    sum(shown) / 100 AS reported_value
FROM entries
GROUP BY month
