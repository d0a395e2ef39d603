-- uses: category_ranges
SELECT
    category,
    start_week + unnest(range(0, end_week - start_week + 1, 7))::INT AS observation_week
FROM category_ranges
