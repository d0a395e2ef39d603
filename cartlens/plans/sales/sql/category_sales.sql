-- uses: sales_analysis_zero_filled
SELECT * FROM sales_analysis_zero_filled WHERE seller = 'All'
