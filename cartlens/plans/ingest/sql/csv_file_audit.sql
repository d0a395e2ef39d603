-- uses: landed_records, landed_values
WITH mistyped AS (
    SELECT DISTINCT file_id, line_number, true AS is_mistyped
    FROM landed_values
    WHERE written IS NOT NULL AND loaded IS NULL
)
SELECT
    file_id,
    table_name,
    count(fields) AS record_count,
    count(*) FILTER (len(fields) < len(header)) AS short_records,
    count(*) FILTER (len(fields) > len(header)) AS long_records,
    count(is_mistyped) AS mistyped_records,
    record_count - short_records - long_records - mistyped_records AS good_records
FROM landing_files
LEFT JOIN landed_records USING (file_id, table_name)
LEFT JOIN mistyped USING (file_id, line_number)
GROUP BY file_id, table_name
