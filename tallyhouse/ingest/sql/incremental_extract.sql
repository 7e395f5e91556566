WITH marks AS (
    SELECT max(order_date) FILTER (load_date < DATE '2025-05-01') AS first_mark,
           max(order_date) FILTER (load_date < DATE '2025-06-01') AS second_mark
    FROM raw_orders
)
SELECT *, CASE WHEN load_date < DATE '2025-05-01' THEN 1
               WHEN load_date < DATE '2025-06-01' THEN 2
               ELSE 3 END AS run_no
FROM raw_orders
WHERE order_date > coalesce(
    CASE run_no WHEN 2 THEN (SELECT first_mark FROM marks)
                WHEN 3 THEN (SELECT second_mark FROM marks) END,
    '-infinity'
)
