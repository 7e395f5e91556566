WITH enriched AS (
    SELECT *, coalesce(
        order_id IS NULL OR customer_name IS NULL OR category IS NULL OR quantity < 0
        OR total_amount < 0 OR status NOT IN ('pending', 'shipped', 'delivered'),
        false
    ) AS is_bad
    FROM {{ enriched_orders }}
),
facts AS (SELECT * FROM enriched WHERE NOT is_bad),
totals (table_name, row_count, revenue) AS (
    SELECT 'raw_orders', count(*), coalesce(sum(total_amount), 0) FROM raw_orders
    UNION ALL
    SELECT 'orders_enriched', count(*), coalesce(sum(total_amount), 0) FROM enriched
    UNION ALL
    SELECT 'orders_quarantine', count(*), coalesce(sum(total_amount), 0) FROM enriched WHERE is_bad
    UNION ALL
    SELECT 'fact_orders', count(*), coalesce(sum(total_amount), 0) FROM facts
    UNION ALL
    SELECT 'dim_customer', count(DISTINCT (customer_name, coalesce(country, 'Unknown'))), NULL
    FROM facts
    UNION ALL
    SELECT 'dim_product', count(DISTINCT (coalesce(product_name, 'Unknown'), category)), NULL
    FROM facts
    UNION ALL
    SELECT 'revenue_by_category', count(DISTINCT category), coalesce(sum(total_amount), 0)
    FROM facts
)
SELECT table_name, row_count, revenue::DECIMAL(18, 2) AS revenue FROM totals
