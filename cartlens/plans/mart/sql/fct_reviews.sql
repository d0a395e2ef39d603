-- uses: orders_in_reporting_period, stg_reviews
SELECT
    order_id,
    customer_id,
    order_status,
    purchase_date_id,
    * EXCLUDE (
        order_id, customer_id, order_status, purchase_date_id, week_end_date, month_end_date
    ),
    week_end_date,
    month_end_date
FROM orders_in_reporting_period
LEFT JOIN stg_reviews USING (order_id)
WHERE order_status = 'delivered'
