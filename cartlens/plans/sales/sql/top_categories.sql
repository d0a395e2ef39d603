-- uses: monthly_category_sales
SELECT row_number() OVER (ORDER BY total_value DESC, category)::INT AS category_rank, *
FROM (
    SELECT category, sum(round(total_value * 100)::BIGINT) / 100 AS total_value
    FROM monthly_category_sales
    GROUP BY category
)
QUALIFY category_rank <= 20
