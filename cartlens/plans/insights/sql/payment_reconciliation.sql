WITH due AS (
    SELECT
        order_id,
        count(*) AS lines,
        sum(round((coalesce(price, 0) + coalesce(freight_value, 0)) * 100)::BIGINT) AS owed
    FROM (SELECT DISTINCT * FROM order_items)
    GROUP BY order_id
),
settled AS (
    SELECT order_id, count(*) AS payments, sum(round(payment_value * 100)::BIGINT) AS paid
    FROM (SELECT DISTINCT * FROM order_payments)
    GROUP BY order_id
)
SELECT
    order_id,
    coalesce(lines, 0) AS line_count,
    coalesce(payments, 0) AS payment_count,
    coalesce(owed, 0) / 100 AS amount_due,
    coalesce(paid, 0) / 100 AS amount_paid,
    (coalesce(paid, 0) - coalesce(owed, 0)) / 100 AS difference,
    CASE
        WHEN lines IS NULL THEN 'no_lines'
        WHEN payments IS NULL THEN 'no_payment'
        ELSE ['underpaid', 'balanced', 'overpaid'][sign(difference) + 2]
    END AS outcome
FROM due
FULL JOIN settled USING (order_id)
WHERE order_id IS NOT NULL
