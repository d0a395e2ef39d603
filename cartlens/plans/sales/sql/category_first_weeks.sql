-- uses: weekly_category_sales
SELECT * EXCLUDE (week_number) FROM weekly_category_sales WHERE week_number <= 20
