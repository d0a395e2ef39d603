-- uses: stg_orders, stg_customers
SELECT *
FROM stg_orders
ANTI JOIN stg_customers USING (customer_id)
WHERE customer_id IS NOT NULL
