-- Delivered orders that have a purchase time and a buyer.
-- uses: delivered_orders, customer_profiles
SELECT *
FROM delivered_orders
JOIN customer_profiles USING (customer_id)
WHERE purchased IS NOT NULL AND buyer IS NOT NULL
