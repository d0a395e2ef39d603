-- uses: landed_columns, landed_values
SELECT
    landed_columns.*,
    CASE
        WHEN count(written) = 0 THEN 'string'
        WHEN count(as_integer) = count(written) THEN 'integer'
        WHEN count(as_double) = count(written) THEN 'double'
        WHEN count(as_time) = count(written) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type
FROM landed_columns
LEFT JOIN landed_values USING (table_name, column_name)
WHERE table_name <> 'category_names'
GROUP BY ALL
