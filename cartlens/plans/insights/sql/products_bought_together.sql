-- uses: basket_contents, product_links
WITH popularity AS (SELECT product_id, count(*) AS baskets FROM basket_contents GROUP BY product_id)
SELECT
    product_links.*,
    a.baskets AS orders_a,
    b.baskets AS orders_b,
    pair_orders / orders_a AS confidence,
    confidence * (SELECT count(DISTINCT order_id) FROM basket_contents) / orders_b AS lift
FROM product_links
JOIN popularity AS a ON a.product_id = product_a
JOIN popularity AS b ON b.product_id = product_b
WHERE product_a < product_b AND pair_orders >= 2
