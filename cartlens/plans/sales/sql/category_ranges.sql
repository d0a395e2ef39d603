-- uses: observations
SELECT category, min(observation_week) AS start_week, max(observation_week) AS end_week
FROM observations
WHERE observation_week IS NOT NULL
GROUP BY ALL
