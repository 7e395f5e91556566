WITH flagged AS (
    SELECT DISTINCT name FROM catalog_datasets
    WHERE dataset_id IN (SELECT dataset_id FROM {{ pii_audit }})
),
tables (name, hops) AS (
    SELECT name, CASE WHEN name IN (FROM flagged) THEN 0 END
    FROM unnest(['shop_customers', 'shop_products', 'raw_orders', 'customer_snapshots']) t (name)
    UNION ALL
    SELECT name, CASE WHEN EXISTS (
        FROM flagged f WHERE f.name IN ('shop_customers', 'shop_products', 'raw_orders')
    ) THEN hops END
    FROM (VALUES ('orders_enriched', 1), ('fact_orders', 2), ('revenue_by_customer', 2),
                 ('dim_customer', 2), ('agg_daily_orders', 3)) t (name, hops)
),
enriched AS (FROM {{ enriched_orders }}),
-- Rows with the same member are one row of their table; those without are a row each.
held (name, customer_id, amount, member) AS (
    SELECT 'shop_customers', customer_id, NULL, NULL FROM shop_customers
    UNION ALL SELECT 'customer_snapshots', customer_id, NULL, NULL FROM customer_snapshots
    UNION ALL SELECT 'shop_products', NULL, NULL, NULL FROM shop_products
    UNION ALL SELECT 'raw_orders', customer_id, total_amount, NULL FROM raw_orders
    UNION ALL SELECT 'orders_enriched', customer_id, total_amount, NULL FROM enriched
    UNION ALL SELECT 'fact_orders', customer_id, total_amount, NULL FROM enriched
    UNION ALL
    SELECT 'revenue_by_customer', customer_id, total_amount, [customer_name, country] FROM enriched
    UNION ALL
    SELECT 'dim_customer', customer_id, NULL,
           [coalesce(customer_name, 'Unknown'), coalesce(country, 'Unknown')]
    FROM enriched
    UNION ALL SELECT 'agg_daily_orders', customer_id, total_amount, [order_day::TEXT] FROM enriched
),
judged AS (
    SELECT tables.name AS table_name, hops, amount, member,
           held.name IS NOT NULL AND member IS NULL AS is_own_row,
           hops IS NULL OR customer_id IS DISTINCT FROM 42 AS stays
    FROM tables LEFT JOIN held ON held.name = tables.name
)
SELECT table_name, hops,
       count(*) FILTER (is_own_row) + count(DISTINCT member) AS rows_before,
       count(*) FILTER (is_own_row AND stays) + count(DISTINCT member) FILTER (stays) AS rows_after,
       (sum(amount) FILTER (stays))::DECIMAL(18, 2) AS amount_after
FROM judged
GROUP BY table_name, hops
