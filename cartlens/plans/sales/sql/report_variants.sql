-- The report without and with zero fill: aggregates with the same labels, merged.
-- uses: rollup_variants
SELECT
    zero_filled,
    period_end_date,
    frequency,
    category,
    seller,
    max(number_of_customers) AS number_of_customers,
    max(average_delivery_time_in_days) AS average_delivery_time_in_days,
    max(number_of_orders) AS number_of_orders,
    sum(item_inventory)::BIGINT AS item_inventory,
    sum(round(total_transport_price * 100)::BIGINT) / 100 AS total_transport_price,
    sum(round(total_value * 100)::BIGINT) / 100 AS total_value
FROM (SELECT DISTINCT * FROM rollup_variants)
GROUP BY ALL
