WITH RECURSIVE filed AS (
    SELECT DISTINCT customer_id, customer_unique_id AS buyer
    FROM customers
    WHERE customer_unique_id IS NOT NULL
),
reachable AS (
    SELECT buyer AS origin, buyer FROM filed
    UNION
    SELECT origin, linked.buyer
    FROM reachable
    JOIN filed AS own USING (buyer)
    JOIN filed AS linked ON linked.customer_id = own.customer_id
)
SELECT
    origin AS customer_unique_id,
    min(buyer) AS person_id,
    count(DISTINCT buyer) AS member_count,
    count(DISTINCT customer_id) AS customer_id_count
FROM reachable
JOIN filed USING (buyer)
GROUP BY origin
