-- uses: gap_filled_lines
SELECT
    category,
    min(observation_week) AS start_week,
    max(observation_week) AS end_week,
    count(DISTINCT observation_week) AS week_count,
    count(*) FILTER (is_interpolated) AS gap_weeks
FROM gap_filled_lines
WHERE category IS NOT NULL
GROUP BY ALL
