-- uses: winning_updates
SELECT *, ((SELECT max(changed_at) FROM order_updates)::DATE - estimated_date)::INT AS days_overdue
FROM (
    SELECT
        order_id,
        order_status,
        changed_at AS last_changed_at,
        order_estimated_delivery_date::DATE AS estimated_date
    FROM winning_updates
    WHERE NOT is_deleted
        AND order_delivered_customer_date IS NULL
        AND coalesce(order_status, '') NOT IN ('delivered', 'canceled', 'unavailable')
)
WHERE estimated_date < (SELECT max(changed_at) FROM order_updates)::DATE
