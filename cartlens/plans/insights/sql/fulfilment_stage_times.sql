-- uses: delivered_orders
SELECT
    month_end_date,
    stage,
    count(*) FILTER (elapsed >= 0) AS measured_orders,
    count(*) FILTER (elapsed IS NULL) AS missing_orders,
    count(*) FILTER (elapsed < 0) AS reversed_orders,
    avg(elapsed) FILTER (elapsed >= 0) AS avg_hours,
    list_sort(list(elapsed) FILTER (elapsed >= 0))[(measured_orders * 9 + 9) // 10] AS p90_hours
FROM (
    SELECT
        purchase_month AS month_end_date,
        unnest(['approval', 'handover', 'transit']) AS stage,
        date_diff(
            'microsecond',
            unnest([purchased, approved, handed_over]),
            unnest([approved, handed_over, delivered])
        ) / 1e6 / 3600 AS elapsed
    FROM delivered_orders
    WHERE purchased IS NOT NULL
)
GROUP BY month_end_date, stage
