-- Odd steps refit the sellers and even steps the states.
-- uses: delivered_orders, parcels, customer_profiles
WITH RECURSIVE observed AS (
    SELECT
        seller_id,
        coalesce(home_state, 'N/A') AS state,
        delivery_days - avg(delivery_days) OVER () AS excess
    FROM delivered_orders
    JOIN parcels USING (order_id)
    LEFT JOIN customer_profiles USING (customer_id)
    WHERE delivery_days IS NOT NULL
),
sides AS (
    SELECT 0 AS parity, state AS given, seller_id AS refitted, excess FROM observed
    UNION ALL
    SELECT 1, seller_id, state, excess FROM observed
),
effects(step, label, observation_count, effect_days) AS (
    SELECT DISTINCT 0, state, 0::BIGINT, 0::DOUBLE FROM observed
    UNION ALL
    SELECT step + 1, refitted, count(*), sum(excess - effect_days) / (count(*) + 10)
    FROM effects
    JOIN sides ON given = label AND parity = step % 2
    WHERE step < 20
    GROUP BY step, refitted
)
SELECT if(step = 19, 'seller', 'state') AS factor, * EXCLUDE (step) FROM effects WHERE step >= 19
