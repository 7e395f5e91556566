WITH marked AS (
    SELECT load_date < DATE '2025-06-01' AS in_baseline, unnest([
        'row_count',
        if(order_id IS NULL, 'null_order_id', NULL),
        if(o.customer_id IS NULL, 'null_customer_id', NULL),
        if(o.product_id IS NULL, 'null_product_id', NULL),
        if(quantity IS NULL, 'null_quantity', NULL),
        if(o.unit_price IS NULL, 'null_unit_price', NULL),
        if(total_amount IS NULL, 'null_total_amount', NULL),
        if(status IS NULL, 'null_status', NULL),
        if(order_date IS NULL, 'null_order_date', NULL),
        if(c.customer_id IS NULL, 'orphan_customer', NULL),
        if(p.product_id IS NULL, 'orphan_product', NULL),
        'day_' || strftime(order_date AT TIME ZONE 'UTC', '%Y-%m-%d')
    ]) AS item
    FROM raw_orders o
    LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
    LEFT JOIN shop_products p ON o.product_id = p.product_id
),
fixed (item) AS (
    SELECT unnest(['row_count', 'orphan_customer', 'orphan_product'])
    UNION ALL
    SELECT 'null_' || column_name FROM {{ null_profile }} WHERE table_name = 'raw_orders'
),
counted AS (
    SELECT item, in_baseline, 1 AS weight FROM marked WHERE item IS NOT NULL
    UNION ALL
    SELECT item, true, 0 FROM fixed
)
SELECT item, sum(weight) FILTER (in_baseline)::BIGINT AS before_value,
       sum(weight)::BIGINT AS after_value, after_value - coalesce(before_value, 0) AS delta,
       CASE WHEN before_value IS NULL THEN 'only_after' WHEN delta = 0 THEN 'same'
            ELSE 'changed' END AS outcome
FROM counted
GROUP BY item
