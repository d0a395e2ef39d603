-- uses: stg_orders, stg_customers, stg_reviews, dim_states
-- uses: fct_reviews, fct_orders_reviews, fct_state_distribution
SELECT *
FROM (
    VALUES
        ('stg_orders', 'staging', 'view', (SELECT count(*) FROM stg_orders), 9),
        ('stg_customers', 'staging', 'view', (SELECT count(*) FROM stg_customers), 5),
        ('stg_reviews', 'staging', 'view', (SELECT count(*) FROM stg_reviews), 6),
        ('dim_dates', 'staging', 'table', DATE '2018-08-31' - DATE '2016-01-01', 38),
        ('dim_states', 'staging', 'table', (SELECT count(*) FROM dim_states), 3),
        ('fct_reviews', 'core', 'table', (SELECT count(*) FROM fct_reviews), 17),
        ('fct_orders_reviews', 'core', 'table', (SELECT count(*) FROM fct_orders_reviews), 5),
        (
            'fct_state_distribution', 'core', 'table',
            (SELECT count(*) FROM fct_state_distribution), 5
        )
) AS models(model, layer, materialization, row_count, column_count)
