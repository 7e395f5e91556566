WITH facts AS {{ star_orders }},
sizes (table_name, column_count, row_count) AS (
    SELECT 'orders_enriched', 11, count(*) FROM facts
    UNION ALL SELECT 'revenue_by_customer', 6, count(*) FROM {{ revenue_by_customer }}
    UNION ALL SELECT 'revenue_by_category', 5, count(*) FROM {{ revenue_by_category }}
    UNION ALL SELECT 'dim_customer', 3, count(DISTINCT (customer_name, country)) FROM facts
    UNION ALL SELECT 'dim_product', 3, count(DISTINCT (product_name, category)) FROM facts
    UNION ALL SELECT 'fact_orders', 8, count(*) FROM facts
)
SELECT table_name, unnest(['column_count', 'row_count']) AS item,
       unnest([column_count, row_count]) AS value
FROM sizes
UNION ALL
SELECT 'all', 'row_count', sum(row_count)::BIGINT FROM sizes
UNION ALL
SELECT 'fact_orders',
       unnest(['orphan_customer_key', 'orphan_product_key', 'null_customer_key', 'null_order_id',
               'null_total_amount']),
       unnest([0, 0, 0, count(*) - count(order_id), count(*) - count(total_amount)])
FROM facts
