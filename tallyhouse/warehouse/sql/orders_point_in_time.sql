SELECT date_trunc('month', o.order_day)::DATE AS order_month,
       coalesce(s.country, 'Unknown') AS country, count(*) AS row_count,
       sum(total_amount)::DECIMAL(18, 2) AS revenue
FROM {{ enriched_orders }} o
ASOF LEFT JOIN {{ extract_dates }} d ON o.order_day >= d.load_date
LEFT JOIN (SELECT DISTINCT * FROM customer_snapshots) s
  ON s.customer_id = o.customer_id AND s.load_date = d.load_date
WHERE o.order_day IS NOT NULL
GROUP BY 1, 2
