SELECT DISTINCT review_id, order_id FROM order_reviews ANTI JOIN market_orders USING (order_id)
