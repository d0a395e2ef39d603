-- Every staged value that a check looks at, with the ids of its row.
-- uses: stg_reviews, stg_orders, stg_customers
SELECT
    'stg_reviews' AS model, review_id AS row_id, order_id AS related_id,
    unnest(['review_id', 'review_score', 'order_id']) AS column_name,
    unnest([review_id, review_score::VARCHAR, order_id]) AS key_value
FROM stg_reviews
UNION ALL
SELECT
    'stg_orders', order_id, customer_id,
    unnest(['order_id', 'customer_id']), unnest([order_id, customer_id])
FROM stg_orders
UNION ALL
SELECT
    'stg_customers', customer_id, customer_unique_id,
    unnest(['customer_unique_id', 'customer_state']), unnest([customer_unique_id, customer_state])
FROM stg_customers
