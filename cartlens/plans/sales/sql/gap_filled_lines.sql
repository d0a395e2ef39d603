-- uses: observations, category_timelines
WITH sold AS (
    SELECT DISTINCT * EXCLUDE (payment_type, price)
    FROM observations
    WHERE category IS NOT NULL AND observation_week IS NOT NULL
),
empty_weeks AS (
    SELECT * FROM category_timelines EXCEPT SELECT category, observation_week FROM sold
)
SELECT
    observation_week,
    last_day(observation_week) AS observation_month,
    category,
    * EXCLUDE (observation_week, category)
FROM (
    SELECT false AS is_interpolated, * FROM sold
    UNION ALL BY NAME
    SELECT true AS is_interpolated, * FROM empty_weeks
)
