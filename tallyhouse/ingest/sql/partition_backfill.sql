SELECT order_day, count(*) AS row_count, sum(total_amount)::DECIMAL(18, 2) AS revenue,
       order_day BETWEEN DATE '2025-05-01' AND DATE '2025-06-30' AS restated
FROM {{ enriched_orders }}
WHERE order_day IS NOT NULL AND (restated OR load_date < DATE '2025-06-01')
GROUP BY order_day
