-- uses: product_links
WITH RECURSIVE moves AS (
    SELECT *, pair_orders / sum(pair_orders) OVER (PARTITION BY product_a) AS chance
    FROM product_links
),
scores AS (
    SELECT
        0 AS step,
        count(*) OVER () AS linked_products,
        product_a AS product_id,
        count(*) AS neighbour_count,
        1 / count(*) OVER () AS score
    FROM product_links
    GROUP BY product_a
    UNION ALL
    SELECT
        step + 1, linked_products, product_b, count(*),
        0.15 / linked_products + 0.85 * sum(score * chance)
    FROM scores
    JOIN moves ON product_a = product_id
    WHERE step < 20
    GROUP BY step, linked_products, product_b
)
SELECT product_id, neighbour_count, score FROM scores WHERE step = 20
