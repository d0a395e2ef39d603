-- uses: fct_orders_reviews
SELECT 0::BIGINT AS total_rows WHERE NOT EXISTS (FROM fct_orders_reviews)
