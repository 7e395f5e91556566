SELECT category, country, count(order_id) AS order_count,
       sum(total_amount)::DECIMAL(18, 2) AS revenue, {{ mean_in_cents }} AS avg_order,
       greatest(floor(sum(total_amount))::BIGINT // 200, 0) AS bar_length,
       row_number() OVER (
           PARTITION BY category ORDER BY sum(total_amount) DESC NULLS LAST, country
       )::INT AS place
FROM {{ star_orders }}
GROUP BY category, country
