-- uses: delivered_lines
SELECT
    product_id,
    cents / 100 AS revenue,
    row_number() OVER ranking AS revenue_rank,
    (sum(cents) OVER ranking) / (sum(cents) OVER ()) AS cumulative_share,
    CASE
        WHEN 100 * (sum(cents) OVER ranking - cents) < 80 * sum(cents) OVER () THEN 'A'
        WHEN 100 * (sum(cents) OVER ranking - cents) < 95 * sum(cents) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (SELECT product_id, sum(price_cents) AS cents FROM delivered_lines GROUP BY product_id)
WHERE product_id IS NOT NULL AND cents > 0
WINDOW ranking AS (ORDER BY cents DESC, product_id)
