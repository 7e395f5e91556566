WITH days (table_name, load_date) AS (
    SELECT 'raw_orders', load_date FROM raw_orders
    UNION SELECT 'order_csv_lines', load_date FROM order_csv_lines
    UNION SELECT 'customer_snapshots', load_date FROM customer_snapshots
)
SELECT a.table_name, a.load_date + 1 AS gap_start, min(b.load_date) - 1 AS gap_end,
       (gap_end - a.load_date)::INT AS missing_days
FROM days a JOIN days b ON a.table_name = b.table_name AND a.load_date < b.load_date
GROUP BY a.table_name, a.load_date
HAVING missing_days > 0
