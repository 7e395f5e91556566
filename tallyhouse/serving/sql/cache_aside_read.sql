WITH cached AS (
    SELECT category, 'cache' AS served_from, count(order_id) AS order_count,
           sum(total_amount)::DECIMAL(18, 2) AS total_revenue,
           {{ mean_in_cents }} AS avg_order_value
    FROM {{ enriched_orders }}
    WHERE load_date < DATE '2025-06-01' AND category IS NOT NULL
    GROUP BY category
    QUALIFY 1 = row_number() OVER (
        PARTITION BY replace(lower(category), ' ', '_') ORDER BY total_revenue NULLS FIRST, category
    )
),
stored AS (
    SELECT category, 'table', order_count, total_revenue, avg_order_value
    FROM {{ revenue_by_category }}
)
SELECT TIMESTAMPTZ '2025-06-01 12:00:00+00' AS read_at, * FROM cached
UNION ALL
SELECT TIMESTAMPTZ '2025-06-01 12:00:00+00', * FROM stored WHERE NOT EXISTS (FROM cached)
UNION ALL
SELECT TIMESTAMPTZ '2025-06-02 12:00:00+00', * FROM stored
