-- uses: delivered_lines
WITH timeline AS (
    SELECT
        category,
        last_day(earliest + to_months(unnest(range(date_diff('month', earliest, latest) + 1))::INT))
            AS purchase_month
    FROM (
        SELECT category, min(purchase_month) AS earliest, max(purchase_month) AS latest
        FROM delivered_lines
        GROUP BY category
    )
),
months AS (
    SELECT
        category, purchase_month,
        count(DISTINCT order_id) AS order_count,
        coalesce(sum(cents), 0) AS cents
    FROM timeline
    LEFT JOIN delivered_lines USING (category, purchase_month)
    GROUP BY category, purchase_month
)
SELECT
    category,
    purchase_month AS month_end_date,
    order_count,
    cents / 100 AS total_value,
    (sum(cents) OVER history) / 100 AS running_value,
    cents / nullif(lag(cents, 1) OVER history, 0) - 1 AS month_growth,
    cents / nullif(lag(cents, 12) OVER history, 0) - 1 AS year_growth,
    rank() OVER (PARTITION BY purchase_month ORDER BY cents DESC)::INT AS value_rank
FROM months
WINDOW history AS (PARTITION BY category ORDER BY purchase_month)
