-- uses: winning_updates
SELECT DISTINCT *, NULL::BIGINT AS last_update_id
FROM market_orders
ANTI JOIN winning_updates USING (order_id)
UNION ALL
SELECT * EXCLUDE (update_id, changed_at, received_at, is_deleted), update_id
FROM winning_updates
WHERE NOT is_deleted
