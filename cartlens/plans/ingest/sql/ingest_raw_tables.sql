-- uses: landed_records, landed_values, landed_columns
WITH records AS (
    SELECT
        table_name,
        count(*) FILTER (len(fields) = len(header)) AS accepted,
        count(*) FILTER (len(fields) <> len(header)) AS rejected
    FROM landed_records
    GROUP BY table_name
)
SELECT
    table_name,
    column_name,
    coalesce(any_value(accepted), 0) AS rows_loaded,
    coalesce(any_value(rejected), 0) AS rows_rejected,
    rows_loaded - count(loaded) AS null_values,
    count(DISTINCT loaded) AS distinct_values
FROM landed_columns
LEFT JOIN records USING (table_name)
LEFT JOIN landed_values USING (table_name, column_name)
GROUP BY table_name, column_name
