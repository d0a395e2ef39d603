-- uses: shipped_lines
SELECT
    seller_state,
    customer_state,
    count(*) AS line_count,
    count(distance_km) AS located_lines,
    avg(distance_km) AS avg_distance_km,
    avg(freight_value) AS avg_freight,
    avg(delivery_days) AS avg_delivery_days
FROM shipped_lines
GROUP BY ALL
