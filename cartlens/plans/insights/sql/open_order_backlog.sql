-- uses: customer_profiles, standing_orders
WITH open_days AS (
    SELECT *, opened + unnest(range(least(closed, last_purchase + 1) - opened))::INT AS backlog_date
    FROM standing_orders
)
SELECT
    backlog_date,
    coalesce(home_state, 'N/A') AS customer_state,
    count(*) AS open_orders,
    count(*) FILTER (promised < backlog_date) AS overdue_orders
FROM open_days
LEFT JOIN customer_profiles USING (customer_id)
GROUP BY ALL
