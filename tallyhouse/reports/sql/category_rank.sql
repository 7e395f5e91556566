SELECT category, count(order_id) AS order_count,
       sum(total_amount)::DECIMAL(18, 2) AS total_revenue, {{ mean_in_cents }} AS avg_order,
       rank() OVER (ORDER BY sum(total_amount) DESC NULLS LAST) AS revenue_rank
FROM {{ star_orders }}
GROUP BY category
