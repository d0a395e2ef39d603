SELECT * REPLACE ('BR-' || customer_state AS customer_state)
FROM (
    SELECT DISTINCT ON (customer_id, customer_unique_id) *
    FROM customers
    ORDER BY
        customer_zip_code_prefix NULLS LAST, customer_city NULLS LAST, customer_state NULLS LAST
)
