-- uses: gap_filled_lines
SELECT DISTINCT
    category,
    observation_month,
    dense_rank() OVER (PARTITION BY category ORDER BY observation_month)::INT AS month_number
FROM gap_filled_lines
WHERE NOT is_interpolated
