-- uses: weekly_category_sales
SELECT
    category,
    own.period_end_date,
    own.total_value,
    avg(earlier.total_value) AS baseline_mean,
    stddev_samp(earlier.total_value) AS baseline_stddev,
    (own.total_value - baseline_mean) / nullif(baseline_stddev, 0) AS z_score
FROM weekly_category_sales AS own
JOIN weekly_category_sales AS earlier USING (category)
WHERE own.week_number - earlier.week_number BETWEEN 1 AND 8
GROUP BY category, own.period_end_date, own.total_value
HAVING count(*) = 8 AND count(DISTINCT earlier.total_value) > 1 AND abs(z_score) > 3
