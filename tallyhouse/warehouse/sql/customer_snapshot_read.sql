WITH reads (read_name, last_day) AS (
    VALUES ('at', DATE '2025-06-01'), ('before', DATE '2025-05-31'), ('hour_ago', DATE '2025-06-30')
)
SELECT DISTINCT read_name, customer_id, load_date AS version_date, name, email, country, created_at
FROM reads
JOIN customer_snapshots
  ON load_date = (SELECT max(load_date) FROM customer_snapshots WHERE load_date <= last_day)
