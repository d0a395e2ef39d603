SELECT
    date_trunc('hour', changed_at) AS hour_start,
    if(is_deleted, 'deleted', coalesce(order_status, 'N/A')) AS status,
    count(*) FILTER (received_at <= changed_at + INTERVAL 24 HOUR) AS on_time_updates,
    count(*) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS late_updates
FROM (SELECT DISTINCT * FROM order_updates)
GROUP BY ALL
