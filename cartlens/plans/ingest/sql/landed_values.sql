-- Each field of each well-formed record: as written, and as loaded under its declared type.
-- uses: landed_records
WITH cells AS (
    SELECT
        file_id, table_name, line_number,
        unnest(header) AS column_name,
        generate_subscripts(header, 1) AS column_position,
        unnest(fields) AS written
    FROM landed_records
    WHERE len(fields) = len(header)
)
SELECT
    *,
    try_cast(regexp_extract(written, '^-?\d+$') AS BIGINT) AS as_integer,
    try_cast(regexp_extract(written, '^-?\d*\.?\d*$') AS DOUBLE) AS as_double,
    try_cast(regexp_extract(written, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP)
        AS as_time,
    CASE
        WHEN regexp_matches(column_name, '_(date|timestamp|at)$')
            THEN as_time::VARCHAR
        WHEN regexp_matches(column_name, '(item_id|sequential|installments|tion_lenght|qty)$')
            THEN try_cast(as_integer AS INT)::VARCHAR
        WHEN regexp_matches(column_name, '(price|_value|_g|_cm|_lat|_lng)$')
            THEN if(as_double = 0, 0, as_double)::VARCHAR
        ELSE written
    END AS loaded
FROM cells
