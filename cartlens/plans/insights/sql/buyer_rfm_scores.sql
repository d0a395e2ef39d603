-- uses: buyer_orders, delivered_lines
WITH buyers AS (
    SELECT
        buyer AS customer_unique_id,
        ((SELECT max(purchased) FROM buyer_orders)::DATE - max(own.purchased)::DATE)::INT
            AS recency_days,
        count(DISTINCT order_id) AS order_count,
        coalesce(sum(cents), 0) / 100 AS total_value
    FROM buyer_orders AS own
    LEFT JOIN delivered_lines USING (order_id)
    GROUP BY buyer
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_value) - 1) // count(*) OVER ())::INT AS monetary_score
FROM buyers
