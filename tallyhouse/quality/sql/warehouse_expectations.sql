WITH orders AS (
    SELECT *, count(order_id) OVER (PARTITION BY order_id) AS copies FROM {{ enriched_orders }}
),
measured (table_name, column_name, rule, unexpected_count, row_count) AS (
    SELECT 'orders_enriched',
           unnest([NULL, 'order_id', 'order_id', 'customer_name', 'total_amount', 'total_amount',
                   'quantity', 'status', 'order_id']),
           unnest(['row_count', 'exists', 'not_null', 'not_null', 'not_null', 'minimum',
                   'minimum', 'in_set', 'unique']),
           unnest([NULL, NULL, count(*) - count(order_id), count(*) - count(customer_name),
                   count(*) - count(total_amount), count(*) FILTER (total_amount < 0),
                   count(*) FILTER (quantity < 1),
                   count(*) FILTER (status NOT IN ('pending', 'shipped', 'delivered')),
                   count(*) FILTER (copies > 1)]),
           count(*)
    FROM orders
    UNION ALL
    SELECT 'revenue_by_customer',
           unnest([NULL, 'customer_name', 'total_revenue', 'total_revenue', 'order_count']),
           unnest(['row_count', 'not_null', 'not_null', 'minimum', 'minimum']),
           unnest([NULL, count(*) - count(customer_name), count(*) - count(total_revenue),
                   count(*) FILTER (total_revenue < 0), count(*) FILTER (order_count < 1)]),
           count(*)
    FROM {{ revenue_by_customer }}
)
SELECT * EXCLUDE (row_count),
       if(rule = 'row_count', row_count > 0, coalesce(unexpected_count, 0) = 0) AS passed,
       bool_and(passed) OVER (PARTITION BY table_name) AS suite_passed
FROM measured
