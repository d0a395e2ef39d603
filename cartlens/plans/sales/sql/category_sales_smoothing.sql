-- uses: weekly_category_sales
WITH RECURSIVE smoothed AS (
    SELECT
        week_number, category, period_end_date, total_value,
        NULL::DOUBLE AS expected_value,
        total_value AS smoothed_level,
        0::DOUBLE AS smoothed_trend
    FROM weekly_category_sales
    WHERE week_number = 1
    UNION ALL
    SELECT
        own.week_number, own.category, own.period_end_date, own.total_value,
        smoothed_level + smoothed_trend AS expected,
        0.3 * own.total_value + 0.7 * expected AS new_level,
        0.1 * (new_level - smoothed_level) + 0.9 * smoothed_trend
    FROM smoothed
    JOIN weekly_category_sales AS own
        ON own.category = smoothed.category AND own.week_number = smoothed.week_number + 1
)
SELECT * EXCLUDE (week_number) FROM smoothed
