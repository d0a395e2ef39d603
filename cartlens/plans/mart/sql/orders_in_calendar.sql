-- uses: stg_orders
SELECT
    order_purchase_date,
    * EXCLUDE (order_purchase_date),
    md5(order_purchase_date::VARCHAR) AS purchase_date_id,
    date_trunc('week', order_purchase_date + 1)::DATE + 5 AS week_end_date,
    last_day(order_purchase_date) AS month_end_date
FROM stg_orders
WHERE order_purchase_date BETWEEN DATE '2016-01-01' AND DATE '2018-08-30'
