WITH source AS (SELECT * FROM raw_orders WHERE order_id IS NOT NULL AND status <> 'cancelled'),
first_run AS (SELECT * FROM source WHERE load_date < DATE '2025-06-01')
SELECT *, 1 AS run_no FROM first_run
UNION ALL
SELECT *, 2 FROM source WHERE coalesce(order_id > (SELECT max(order_id) FROM first_run), true)
