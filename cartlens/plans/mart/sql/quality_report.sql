-- uses: check_unique_keys, check_not_null, check_review_scores, check_relationships
-- uses: orphan_reviews, delivered_before_purchase, empty_satisfaction_fact
WITH checks(severity, check_name) AS (
    SELECT 'warn', unnest([
        'stg_reviews.review_id.unique',
        'stg_reviews.review_id.not_null',
        'stg_reviews.review_score.not_null',
        'stg_reviews.review_score.accepted_values',
        'stg_orders.order_id.unique',
        'stg_orders.order_id.not_null',
        'stg_orders.customer_id.not_null',
        'stg_customers.customer_unique_id.unique',
        'stg_customers.customer_unique_id.not_null',
        'stg_customers.customer_state.unique',
        'stg_customers.customer_state.not_null',
        'stg_customers.customer_state.relationship'
    ])
    UNION ALL
    SELECT 'error', unnest([
        'stg_reviews.order_id.relationship',
        'stg_reviews.order_id.no_orphan',
        'stg_orders.customer_id.relationship',
        'stg_orders.order_delivered_customer_date.after_purchase',
        'fct_orders_reviews.all.not_empty'
    ])
),
findings(check_name, found) AS (
    SELECT model || '.' || column_name || '.unique', 1 FROM check_unique_keys
    UNION ALL
    SELECT model || '.' || column_name || '.not_null', 1 FROM check_not_null
    UNION ALL
    SELECT model || '.' || column_name || '.relationship', row_count FROM check_relationships
    UNION ALL
    SELECT 'stg_reviews.review_score.accepted_values', 1 FROM check_review_scores
    UNION ALL
    SELECT 'stg_reviews.order_id.no_orphan', 1 FROM orphan_reviews
    UNION ALL
    SELECT 'stg_orders.order_delivered_customer_date.after_purchase', 1
    FROM delivered_before_purchase
    UNION ALL
    SELECT 'fct_orders_reviews.all.not_empty', 1 FROM empty_satisfaction_fact
)
SELECT
    check_name,
    severity,
    coalesce(sum(found), 0)::BIGINT AS failures,
    if(failures = 0, 'pass', severity) AS status
FROM checks
LEFT JOIN findings USING (check_name)
GROUP BY check_name, severity
