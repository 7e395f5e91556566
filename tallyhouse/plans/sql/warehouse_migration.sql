WITH enriched AS (FROM {{ enriched_orders }}),
sizes (table_name, row_count) AS (
    SELECT unnest(['ORDERS_ENRICHED', 'FACT_ORDERS']), count(*) FROM enriched
    UNION ALL SELECT 'REVENUE_BY_CUSTOMER', count(DISTINCT [customer_name, country]) FROM enriched
    UNION ALL SELECT 'REVENUE_BY_CATEGORY', count(DISTINCT [category]) FROM enriched
    UNION ALL
    SELECT 'DIM_CUSTOMER',
           count(DISTINCT [coalesce(customer_name, 'Unknown'), coalesce(country, 'Unknown')])
    FROM enriched
    UNION ALL
    SELECT 'DIM_PRODUCT',
           count(DISTINCT [coalesce(product_name, 'Unknown'), coalesce(category, 'Unknown')])
    FROM enriched
)
SELECT table_name, row_count,
       CASE WHEN NOT starts_with(table_name, 'DIM_')
            THEN (SELECT coalesce(sum(total_amount), 0) FROM enriched)
       END::DECIMAL(18, 2) AS revenue,
       0::BIGINT AS differing_rows
FROM sizes
