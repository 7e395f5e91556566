WITH held (table_name, customer_id, amount) AS (
    SELECT 'shop_customers', customer_id, NULL FROM shop_customers
    UNION ALL SELECT 'customer_snapshots', customer_id, NULL FROM customer_snapshots
    UNION ALL SELECT 'raw_orders', customer_id, total_amount FROM raw_orders
    UNION ALL SELECT 'order_batches', customer_id, amount FROM order_batches
),
names (name, no_amount) AS (
    VALUES ('shop_customers', NULL), ('customer_snapshots', NULL), ('raw_orders', 0),
           ('order_batches', 0)
)
SELECT name AS table_name, count(held.table_name) AS rows_before,
       count(held.table_name) FILTER (customer_id IS DISTINCT FROM 42) AS rows_after,
       coalesce(sum(amount), no_amount)::DECIMAL(18, 2) AS amount_before,
       coalesce(sum(amount) FILTER (customer_id IS DISTINCT FROM 42), no_amount)::DECIMAL(18, 2)
           AS amount_after
FROM names LEFT JOIN held ON held.table_name = name
GROUP BY name, no_amount
UNION ALL
SELECT 'revenue_by_customer', count(DISTINCT (customer_name, country)),
       count(DISTINCT (customer_name, country)) FILTER (customer_id IS DISTINCT FROM 42),
       coalesce(sum(total_amount), 0)::DECIMAL(18, 2),
       coalesce(sum(total_amount) FILTER (customer_id IS DISTINCT FROM 42), 0)::DECIMAL(18, 2)
FROM {{ enriched_orders }}
