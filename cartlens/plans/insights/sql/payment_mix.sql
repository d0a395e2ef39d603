-- uses: delivered_orders
SELECT
    * EXCLUDE (cents),
    cents / nullif(sum(cents) OVER (PARTITION BY month_end_date), 0) AS value_share
FROM (
    SELECT
        purchase_month AS month_end_date,
        coalesce(payment_type, 'N/A') AS payment_type,
        count(*) AS payment_count,
        count(DISTINCT order_id) AS order_count,
        sum(round(coalesce(payment_value, 0) * 100)::BIGINT) AS cents,
        cents / 100 AS paid_value,
        avg(payment_installments) AS avg_installments
    FROM (SELECT DISTINCT * FROM order_payments)
    JOIN delivered_orders USING (order_id)
    WHERE purchased IS NOT NULL
    GROUP BY 1, 2
)
