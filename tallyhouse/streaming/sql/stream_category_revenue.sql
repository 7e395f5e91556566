SELECT category, order_day, count(order_id) AS order_count,
       sum(total_amount)::DECIMAL(18, 2) AS total_revenue
FROM {{ enriched_orders }}
GROUP BY category, order_day
