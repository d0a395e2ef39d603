-- uses: orders_in_calendar
SELECT * FROM orders_in_calendar WHERE order_purchase_date >= DATE '2017-01-01'
