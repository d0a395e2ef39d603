-- uses: sales_analysis_zero_filled
SELECT
    period_end_date, frequency, category, seller, own.total_value,
    latest.total_value AS total_value_filled
FROM sales_analysis_zero_filled AS own
ASOF LEFT JOIN (SELECT * FROM sales_analysis_zero_filled WHERE total_value <> 0) AS latest
    USING (frequency, category, seller, period_end_date)
