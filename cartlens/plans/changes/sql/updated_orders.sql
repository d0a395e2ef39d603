-- The orders after all updates, in the shape of the export.
-- uses: orders_upsert
SELECT * EXCLUDE (last_update_id) FROM orders_upsert
