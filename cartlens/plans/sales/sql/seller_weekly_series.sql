-- uses: delivered_lines
WITH timeline AS (
    SELECT seller_id, earliest + unnest(range(0, latest - earliest + 1, 7))::INT AS sales_week
    FROM (
        SELECT seller_id, min(sales_week) AS earliest, max(sales_week) AS latest
        FROM delivered_lines
        WHERE seller_id IS NOT NULL
        GROUP BY seller_id
    )
),
weeks AS (
    SELECT seller_id, sales_week, count(cents) AS line_count, coalesce(sum(cents), 0) AS cents
    FROM timeline
    LEFT JOIN delivered_lines USING (seller_id, sales_week)
    GROUP BY seller_id, sales_week
)
SELECT
    seller_id,
    sales_week AS week_end_date,
    line_count = 0 AS is_interpolated,
    line_count,
    cents / 100 AS total_value,
    (arg_max(cents, sales_week) FILTER (cents <> 0) OVER so_far) / 100 AS total_value_filled,
    sign(sum(cents) OVER recent)
        * ((2 * abs(sum(cents) OVER recent) + count(*) OVER recent) // (2 * count(*) OVER recent))
        / 100 AS total_value_rolled
FROM weeks
WINDOW
    so_far AS (PARTITION BY seller_id ORDER BY sales_week),
    recent AS (PARTITION BY seller_id ORDER BY sales_week ROWS 3 PRECEDING)
