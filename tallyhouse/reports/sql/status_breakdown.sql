SELECT status, order_count,
       (((2000 * order_count + total) // (2 * total))::INT * 0.1)::DECIMAL(4, 1) AS pct
FROM (
    SELECT status, count(*) AS order_count, sum(count(*)) OVER () AS total
    FROM raw_orders
    WHERE status <> 'cancelled'
    GROUP BY status
)
