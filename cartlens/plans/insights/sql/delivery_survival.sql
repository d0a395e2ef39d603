-- uses: customer_profiles, standing_orders
WITH durations AS (
    SELECT
        last_day(opened) AS month_end_date,
        coalesce(home_state, 'N/A') AS customer_state,
        coalesce(closed <= last_purchase, false) AS has_arrived,
        (if(has_arrived, closed, last_purchase) - opened)::INT AS elapsed_days
    FROM standing_orders
    LEFT JOIN customer_profiles USING (customer_id)
),
steps AS (
    SELECT
        month_end_date, customer_state, elapsed_days,
        (sum(count(*)) OVER (PARTITION BY month_end_date, customer_state ORDER BY elapsed_days DESC))
            ::BIGINT AS orders_at_risk,
        count(*) FILTER (has_arrived) AS delivered_orders,
        count(*) FILTER (NOT has_arrived) AS waiting_orders
    FROM durations
    WHERE elapsed_days >= 0
    GROUP BY month_end_date, customer_state, elapsed_days
)
SELECT *, 1 - product(1 - delivered_orders / orders_at_risk) OVER so_far AS delivered_share
FROM steps
WINDOW so_far AS (PARTITION BY month_end_date, customer_state ORDER BY elapsed_days)
