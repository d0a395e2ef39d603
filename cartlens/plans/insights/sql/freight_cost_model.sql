-- The rate per km is the slope on the part of the distance that weight does not explain.
-- uses: shipped_lines
WITH samples AS (
    SELECT
        unnest(list_distinct([category, 'All'])) AS category, freight_value, kg, distance_km AS km
    FROM shipped_lines
    JOIN (SELECT product_id, min(product_weight_g) / 1000 AS kg FROM products GROUP BY product_id)
        USING (product_id)
    WHERE freight_value + kg + distance_km IS NOT NULL
),
detours AS (
    SELECT *, km - kg * regr_slope(km, kg) OVER peers AS detour
    FROM samples
    WINDOW peers AS (PARTITION BY category)
    QUALIFY min(kg) OVER peers < max(kg) OVER peers AND min(km) OVER peers < max(km) OVER peers
),
distance_rates AS (
    SELECT category, regr_slope(freight_value, detour) AS fee_per_km
    FROM detours
    GROUP BY category
    HAVING var_pop(detour) > 1e-11 * var_pop(km)
),
fits AS (
    SELECT
        category,
        regr_intercept(freight_value - fee_per_km * km, kg) AS base_fee,
        regr_slope(freight_value - fee_per_km * km, kg) AS fee_per_kg,
        fee_per_km
    FROM samples
    JOIN distance_rates USING (category)
    GROUP BY ALL
)
SELECT
    category,
    count(*) AS line_count,
    base_fee,
    fee_per_kg,
    fee_per_km,
    sqrt(avg((freight_value - base_fee - fee_per_kg * kg - fee_per_km * km) ** 2)) AS rmse
FROM samples
LEFT JOIN fits USING (category)
GROUP BY ALL
HAVING line_count >= 30
