-- uses: delivered_order_rows
SELECT
    order_id,
    customer_id,
    order_status,
    order_purchase_timestamp,
    order_delivered_customer_date,
    order_purchase_timestamp::DATE AS order_purchase_date,
    (order_delivered_customer_date::DATE - order_purchase_date)::INT AS delivery_time_in_days,
    date_trunc('week', order_purchase_date + 1)::DATE + 4 AS week_end_date,
    last_day(order_purchase_date) AS month_end_date
FROM delivered_order_rows
