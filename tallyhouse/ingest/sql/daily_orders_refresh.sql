SELECT order_day, count(order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
       sum(total_amount)::DECIMAL(18, 2) AS total_revenue, {{ mean_in_cents }} AS avg_order_value
FROM {{ enriched_orders }}
WHERE order_day IS NOT NULL
GROUP BY order_day
