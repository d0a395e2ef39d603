-- Each record of each landed file as a list of fields, beside the file's header.
WITH lines AS (
    SELECT file_id, table_name, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_number
    FROM (
        SELECT *, regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+') AS texts
        FROM landing_files
    )
),
split AS (
    SELECT
        * EXCLUDE (line),
        [
            nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)
        ] AS fields
    FROM lines
)
SELECT *, first(fields) OVER (PARTITION BY file_id ORDER BY line_number) AS header
FROM split
QUALIFY line_number > 1
