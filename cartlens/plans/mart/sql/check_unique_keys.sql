-- uses: checked_values
SELECT model, column_name, key_value, count(*) AS occurrences
FROM checked_values
WHERE model = 'stg_customers'
    OR model || '.' || column_name IN ('stg_reviews.review_id', 'stg_orders.order_id')
GROUP BY ALL
HAVING count(key_value) > 1
