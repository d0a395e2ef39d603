-- Every two products that share orders, in both directions.
-- uses: basket_contents
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders
FROM basket_contents AS a
JOIN basket_contents AS b USING (order_id)
WHERE a.product_id <> b.product_id
GROUP BY ALL
