-- uses: gap_filled_lines
SELECT * REPLACE (
    ifnull(delivery_time_in_days, 0) AS delivery_time_in_days,
    ifnull(order_item_id, 0) AS order_item_id,
    ifnull(freight_value, 0) AS freight_value,
    ifnull(total_price, 0) AS total_price
)
FROM gap_filled_lines
