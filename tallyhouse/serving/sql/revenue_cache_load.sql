WITH revenue (prefix, name, country) AS (
    SELECT 'revenue:category:', category, NULL, * EXCLUDE (category) FROM {{ revenue_by_category }}
    UNION ALL
    SELECT 'revenue:customer:', * FROM {{ revenue_by_customer }}
)
SELECT prefix || replace(lower(name), ' ', '_') AS cache_key, name, country,
       order_count::TEXT AS order_count, r.total_revenue::TEXT AS total_revenue,
       avg_order_value::TEXT AS avg_order_value, as_of_date::TEXT AS as_of_date,
       TIMESTAMPTZ '2025-07-02 00:00:00+00' AS expires_at
FROM revenue r
WHERE name IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY cache_key ORDER BY r.total_revenue NULLS FIRST, name, country NULLS FIRST
)
