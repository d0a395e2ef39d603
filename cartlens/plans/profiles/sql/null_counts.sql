-- uses: source_columns, source_values, table_shapes
SELECT table_name, column_name, row_count - count(written) AS nulls_count
FROM source_columns
JOIN table_shapes USING (table_name)
LEFT JOIN source_values USING (table_name, column_name)
GROUP BY table_name, column_name, row_count
