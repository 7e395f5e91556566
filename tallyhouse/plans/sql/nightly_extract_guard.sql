WITH nights (run_date) AS (VALUES (DATE '2025-06-01'), (DATE '2025-06-02'), (DATE '2025-06-30')),
enriched AS (
    SELECT run_date, total_amount, coalesce(
        order_id IS NULL OR c.name IS NULL OR category IS NULL OR quantity < 0
        OR total_amount < 0 OR status NOT IN ('pending', 'shipped', 'delivered'),
        false
    ) AS is_bad
    FROM nights
    JOIN raw_orders o ON o.load_date <= run_date AND status <> 'cancelled'
    LEFT JOIN (SELECT DISTINCT * FROM customer_snapshots) c
        ON c.load_date = run_date AND c.customer_id = o.customer_id
    LEFT JOIN shop_products USING (product_id)
),
judged AS (
    SELECT run_date, count(*) FILTER (NOT is_bad) AS facts, count(*) FILTER (is_bad) AS held,
           sum(total_amount) FILTER (NOT is_bad) AS amount,
           CASE WHEN NOT EXISTS (FROM shop_products)
                  OR NOT EXISTS (FROM raw_orders WHERE load_date <= run_date)
                  OR NOT EXISTS (FROM customer_snapshots WHERE load_date = run_date)
                THEN 'empty_extract'
                WHEN facts = 0 THEN 'no_facts'
                ELSE 'loaded' END AS outcome
    FROM nights LEFT JOIN enriched USING (run_date)
    GROUP BY run_date
)
SELECT night.run_date, night.outcome, last.run_date AS as_of_date,
       coalesce(last.facts, 0) AS fact_rows, coalesce(last.held, 0) AS quarantine_rows,
       coalesce(last.amount, 0)::DECIMAL(18, 2) AS revenue
FROM judged night
ASOF LEFT JOIN (FROM judged WHERE outcome = 'loaded') last ON night.run_date >= last.run_date
