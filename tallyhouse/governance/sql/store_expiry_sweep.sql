WITH buyers AS (SELECT DISTINCT customer_id FROM raw_orders WHERE status <> 'cancelled'),
loads (name, written_at) AS (
    SELECT name, TIMESTAMPTZ '2025-06-30 06:00:00+00'
    FROM customer_snapshots JOIN buyers USING (customer_id)
    WHERE load_date = (SELECT max(load_date) FROM customer_snapshots)
    UNION ALL
    SELECT name, TIMESTAMPTZ '2025-07-01 00:00:00+00'
    FROM shop_customers JOIN buyers USING (customer_id)
),
held (store, expires_at) AS (
    SELECT 'documents', event_time + INTERVAL 168 HOURS FROM sensor_readings
    UNION ALL
    SELECT 'cache', max(written_at) + INTERVAL 24 HOURS FROM loads
    WHERE name IS NOT NULL
    GROUP BY replace(lower(name), ' ', '_')
),
sweeps AS (
    SELECT store, swept_at, lag(swept_at) OVER (PARTITION BY store ORDER BY swept_at) AS previous
    FROM (
        SELECT store, unnest(
            ['2025-07-01 12:00:00+00', '2025-07-04 12:00:00+00', '2025-07-31 12:00:00+00']
        )::TIMESTAMPTZ AS swept_at
        FROM (VALUES ('documents'), ('cache')) stores (store)
    )
)
SELECT store, swept_at,
       count(*) FILTER (expires_at < swept_at) - count(*) FILTER (expires_at < previous)
           AS rows_expired,
       count(*) FILTER (expires_at >= swept_at) AS rows_kept,
       min(expires_at) FILTER (expires_at >= swept_at) AS next_expiry
FROM sweeps LEFT JOIN held USING (store)
GROUP BY store, swept_at
