-- The weekly category rows of the zero-filled report, numbered within their category.
-- uses: sales_analysis_zero_filled
SELECT *, row_number() OVER (PARTITION BY category ORDER BY period_end_date) AS week_number
FROM sales_analysis_zero_filled
WHERE category <> 'All' AND seller = 'All' AND frequency = 'WEEKLY'
