SELECT category, count(order_id) AS order_count,
       sum(total_amount)::DECIMAL(18, 2) AS total_revenue,
       {{ mean_in_cents }} AS avg_order_value, DATE '2025-07-01' AS as_of_date
FROM {{ enriched_orders }}
GROUP BY category
