-- uses: basket_contents, product_categories
WITH RECURSIVE contents AS (
    SELECT DISTINCT order_id, category, count(DISTINCT order_id) OVER () AS baskets
    FROM basket_contents
    JOIN product_categories USING (product_id)
),
frequent AS (
    SELECT [category] AS members, list(order_id) AS holders, baskets
    FROM contents
    GROUP BY category, baskets
    HAVING count(*) >= 5 AND count(*) * 1000 >= baskets
    UNION ALL
    SELECT list_append(members, category), list(order_id), baskets
    FROM (SELECT members, unnest(holders) AS order_id FROM frequent)
    JOIN contents USING (order_id)
    WHERE category > members[-1]
    GROUP BY members, category, baskets
    HAVING count(*) >= 5 AND count(*) * 1000 >= baskets
)
SELECT
    array_to_string(members, '|') AS categories,
    len(members)::INT AS set_size,
    len(holders) AS order_count,
    order_count / baskets AS support
FROM frequent
