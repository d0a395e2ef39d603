-- uses: checked_values
SELECT model, column_name, row_id, related_id
FROM checked_values
WHERE key_value IS NULL AND model || '.' || column_name <> 'stg_reviews.order_id'
