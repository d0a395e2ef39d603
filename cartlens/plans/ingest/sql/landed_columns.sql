-- The header of each table that has a file.
SELECT DISTINCT
    table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS column_position
FROM (
    SELECT table_name, regexp_extract_all(split_part(content, chr(10), 1), '\w+') AS names
    FROM landing_files
)
