WITH dates AS {{ extract_dates }},
islands AS (
    SELECT *, extract_no - row_number() OVER (
        PARTITION BY customer_id, name, email, country ORDER BY load_date
    ) AS island
    FROM (SELECT DISTINCT * FROM customer_snapshots) s JOIN dates USING (load_date)
),
runs AS (
    SELECT customer_id, name, email, country, min(load_date) AS valid_from,
           max(load_date) AS load_date
    FROM islands
    GROUP BY customer_id, name, email, country, island
)
SELECT customer_id, valid_from, next_date AS valid_to, name, email, country,
       row_number() OVER (PARTITION BY customer_id ORDER BY valid_from)::INT AS version_no,
       next_date IS NULL AS is_current
FROM runs JOIN dates USING (load_date)
