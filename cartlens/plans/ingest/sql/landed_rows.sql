-- Each well-formed record as the list of its loaded values.
-- uses: landed_values
SELECT file_id, table_name, list(loaded ORDER BY column_position) AS v
FROM landed_values
GROUP BY file_id, table_name, line_number
