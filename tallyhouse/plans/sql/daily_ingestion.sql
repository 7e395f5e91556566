WITH enriched AS (
    SELECT c.name, country, category, total_amount
    FROM raw_orders
    LEFT JOIN shop_customers c USING (customer_id)
    LEFT JOIN shop_products USING (product_id)
    WHERE status IS DISTINCT FROM 'cancelled'
),
totals (table_name, row_count, revenue) AS (
    SELECT 'orders_enriched', count(*), sum(total_amount) FROM enriched
    UNION ALL
    SELECT 'revenue_by_customer', count(DISTINCT (name, country)), sum(total_amount)
    FROM enriched WHERE name IS NOT NULL AND country IS NOT NULL
    UNION ALL
    SELECT 'revenue_by_category', count(DISTINCT category), sum(total_amount)
    FROM enriched WHERE category IS NOT NULL
)
SELECT table_name, row_count, coalesce(revenue, 0)::DECIMAL(18, 2) AS revenue FROM totals
