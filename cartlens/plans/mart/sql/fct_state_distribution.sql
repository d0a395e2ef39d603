-- uses: deliveries_by_state
SELECT
    month_end_date,
    state,
    iso_code,
    count(order_id) AS number_of_orders,
    list_sort(list(delivery_length_days))[(count(delivery_length_days) + 1) // 2]
        AS median_delivery_days
FROM deliveries_by_state
GROUP BY ALL
