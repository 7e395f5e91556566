WITH orders AS {{ enriched_orders }},
calendar AS (
    SELECT unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE
        AS calendar_day
    FROM orders
)
SELECT calendar_day, strftime(calendar_day, '%Y%m%d')::INT AS date_key,
       isodow(calendar_day)::INT AS day_of_week, count(order_day) AS row_count,
       coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue,
       sum(revenue) OVER (ORDER BY calendar_day)::DECIMAL(18, 2) AS running_revenue
FROM calendar LEFT JOIN orders ON order_day = calendar_day
GROUP BY calendar_day
