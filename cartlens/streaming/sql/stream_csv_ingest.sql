-- uses: landed_rows
SELECT
    file_id,
    v[1] AS order_id,
    v[2]::INT AS order_item_id,
    v[3] AS product_id,
    v[4] AS seller_id,
    v[5]::TIMESTAMP AS shipping_limit_date,
    v[6]::DOUBLE AS price,
    v[7]::DOUBLE AS freight_value
FROM landed_rows
WHERE table_name = 'order_items'
