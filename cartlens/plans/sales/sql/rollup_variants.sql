-- The report's aggregates at its three levels, without and with zero fill.
-- uses: gap_filled_lines, zero_filled_lines
WITH labelled AS (
    SELECT
        * EXCLUDE (category),
        if(frequency = 'WEEKLY', observation_week, observation_month) AS period_end_date,
        if(depth >= 1 AND category IS NOT NULL, category, 'All') AS category,
        if(depth = 2 AND seller_id IS NOT NULL, seller_id, 'All') AS seller,
        [category, seller_id][1:depth] AS cell,
        delivery_time_in_days AS days
    FROM (
        SELECT false AS zero_filled, * FROM gap_filled_lines
        UNION ALL
        SELECT true, * FROM zero_filled_lines
    ),
    unnest(['WEEKLY', 'MONTHLY']) AS frequencies(frequency),
    unnest([0, 1, 2]) AS depths(depth)
)
SELECT
    zero_filled,
    period_end_date,
    frequency,
    category,
    seller,
    count(customer_id) AS number_of_customers,
    sign(sum(days)) * ((200 * abs(sum(days)) + count(days)) // (2 * count(days))) / 100
        AS average_delivery_time_in_days,
    count(order_id) AS number_of_orders,
    sum(order_item_id)::BIGINT AS item_inventory,
    sum(round(freight_value * 100)::BIGINT) / 100 AS total_transport_price,
    sum(round(total_price * 100)::BIGINT) / 100 AS total_value
FROM labelled
GROUP BY zero_filled, period_end_date, frequency, category, seller, cell
