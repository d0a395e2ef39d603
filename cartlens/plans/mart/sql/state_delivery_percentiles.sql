-- uses: deliveries_by_state
SELECT
    * EXCLUDE (sorted_days),
    sorted_days[(measured_rows * 50 + 99) // 100] AS median_days,
    sorted_days[(measured_rows * 90 + 99) // 100] AS p90_days,
    sorted_days[(measured_rows * 99 + 99) // 100] AS p99_days
FROM (
    SELECT
        month_end_date, iso_code, region,
        count(delivery_length_days) AS measured_rows,
        list_sort(list(delivery_length_days)) AS sorted_days
    FROM deliveries_by_state
    GROUP BY ALL
)
