SELECT strftime(order_day, '%Y%m%d')::INT AS date_key, customer_id, count(*) AS row_count,
       sum(total_amount)::DECIMAL(18, 2) AS revenue
FROM {{ enriched_orders }}
WHERE order_day BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
GROUP BY ALL
