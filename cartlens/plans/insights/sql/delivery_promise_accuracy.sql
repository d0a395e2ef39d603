-- uses: delivered_orders, customer_profiles
SELECT
    coalesce(home_state, 'N/A') AS customer_state,
    count(*) AS order_count,
    avg(promised::DATE - purchased::DATE) AS avg_promised_days,
    avg(delivery_days) AS avg_delivery_days,
    avg((delay_days > 0)::INT) AS late_share,
    list_sort(list(delivery_days))[(count(*) * 95 + 99) // 100]::INT AS safe_promise_days
FROM delivered_orders
LEFT JOIN customer_profiles USING (customer_id)
WHERE purchased IS NOT NULL AND delay_days IS NOT NULL
GROUP BY ALL
