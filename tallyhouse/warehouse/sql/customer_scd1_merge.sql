SELECT customer_id, name, email, country, created_at,
       min(load_date) OVER (PARTITION BY customer_id) AS first_seen, load_date AS last_seen
FROM customer_snapshots
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_date DESC) = 1
