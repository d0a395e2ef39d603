-- uses: delivered_lines
SELECT
    sales_week AS week_end_date,
    category,
    count(*) AS line_count,
    sum(freight_cents) / 100 AS total_transport_price,
    sum(cents) / 100 AS total_value
FROM delivered_lines
WHERE purchased IS NOT NULL
GROUP BY ALL
