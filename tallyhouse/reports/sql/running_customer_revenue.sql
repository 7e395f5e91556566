SELECT customer_id, order_id, order_date, total_amount, count(*) OVER w AS running_orders,
       coalesce(sum(total_amount) OVER w, 0)::DECIMAL(18, 2) AS running_revenue
FROM raw_orders
WHERE status <> 'cancelled' AND customer_id IS NOT NULL AND order_date IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)
