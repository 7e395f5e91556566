SELECT customer_name, country, count(order_id) AS order_count,
       sum(total_amount)::DECIMAL(18, 2) AS total_spend,
       rank() OVER (ORDER BY sum(total_amount) DESC NULLS LAST) AS spend_rank
FROM {{ star_orders }}
GROUP BY customer_name, country
