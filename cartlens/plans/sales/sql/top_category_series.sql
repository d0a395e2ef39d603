-- uses: monthly_category_sales, top_categories
SELECT period_end_date, category, total_value
FROM monthly_category_sales
SEMI JOIN top_categories USING (category)
