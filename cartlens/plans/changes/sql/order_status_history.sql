WITH statuses AS (
    SELECT DISTINCT
        order_id, changed_at, update_id, if(is_deleted, 'deleted', order_status) AS status
    FROM order_updates
),
numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY order_id ORDER BY changed_at, update_id) AS in_order,
        row_number() OVER (PARTITION BY order_id, status ORDER BY changed_at, update_id)
            AS in_status
    FROM statuses
)
SELECT
    order_id,
    (row_number() OVER periods)::INT AS version_number,
    status,
    min(changed_at) AS valid_from,
    lead(min(changed_at)) OVER periods AS valid_to,
    valid_to IS NULL AS is_current,
    count(*) AS update_count
FROM numbered
GROUP BY order_id, status, in_order - in_status
WINDOW periods AS (PARTITION BY order_id ORDER BY min(in_order))
