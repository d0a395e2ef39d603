-- uses: stg_orders, stg_reviews
SELECT * FROM stg_orders LEFT JOIN stg_reviews USING (order_id)
