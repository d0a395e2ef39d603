-- uses: delivered_lines, monthly_sales_trend
WITH sold AS (
    SELECT
        category, [product_id] AS product, purchase_month AS month_end_date,
        count(*) AS units, sum(price_cents) AS revenue, sum(freight_cents) AS freight
    FROM delivered_lines
    GROUP BY ALL
),
earlier AS (
    SELECT * REPLACE (last_day(month_end_date + 1) AS month_end_date) FROM sold
),
parts AS (
    SELECT
        category, month_end_date,
        (sold.units - earlier.units) * earlier.revenue AS moved,
        sign(moved) * ((2 * abs(moved) + earlier.units) // (2 * earlier.units)) AS volume,
        sold.revenue - earlier.revenue - volume AS price,
        if(earlier.units IS NULL, sold.revenue, 0) AS started,
        if(sold.units IS NULL, -earlier.revenue, 0) AS stopped,
        coalesce(sold.freight, 0) - coalesce(earlier.freight, 0) AS freight_change
    FROM sold
    FULL JOIN earlier USING (category, product, month_end_date)
),
months AS (
    SELECT
        category, month_end_date,
        round(100 * (total_value - lag(total_value, 1, 0) OVER history)) / 100 AS value_change
    FROM monthly_sales_trend
    WINDOW history AS (PARTITION BY category ORDER BY month_end_date)
)
SELECT
    category,
    month_end_date,
    value_change,
    coalesce(sum(volume), 0) / 100 AS volume_effect,
    coalesce(sum(price), 0) / 100 AS price_effect,
    coalesce(sum(started), 0) / 100 AS started_effect,
    coalesce(sum(stopped), 0) / 100 AS stopped_effect,
    coalesce(sum(freight_change), 0) / 100 AS freight_effect
FROM months
LEFT JOIN parts USING (category, month_end_date)
GROUP BY ALL
