-- uses: source_columns, source_values
SELECT
    table_name,
    column_name,
    count(written) AS value_count,
    avg(number) AS mean_value,
    stddev_samp(number) AS stddev_value,
    min(number) AS min_value,
    max(number) AS max_value,
    min(words) AS min_text,
    max(words) AS max_text
FROM (
    SELECT
        *,
        if(column_type = 'VARCHAR', written, NULL) AS words,
        if(column_type = 'VARCHAR', NULL, try_cast(written AS DOUBLE)) AS number
    FROM source_columns
    LEFT JOIN source_values USING (table_name, column_name)
    WHERE column_type IN ('INTEGER', 'DOUBLE', 'VARCHAR')
)
GROUP BY ALL
