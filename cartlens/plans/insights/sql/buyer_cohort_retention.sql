-- uses: buyer_orders
WITH cohorts AS (
    SELECT
        buyer,
        min(purchase_month) AS cohort_month,
        count(*) OVER (PARTITION BY min(purchase_month)) AS cohort_size
    FROM buyer_orders
    GROUP BY buyer
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, purchase_month)::INT AS months_since,
    count(DISTINCT buyer) AS active_buyers,
    count(*) AS order_count,
    cohort_size,
    active_buyers / cohort_size AS retention
FROM buyer_orders
JOIN cohorts USING (buyer)
GROUP BY cohort_month, months_since, cohort_size
