-- The least person, zip prefix and state of each customer id.
SELECT
    customer_id,
    min(customer_unique_id) AS buyer,
    min(customer_zip_code_prefix) AS home_zip,
    min(customer_state) AS home_state
FROM customers
WHERE customer_id IS NOT NULL
GROUP BY customer_id
