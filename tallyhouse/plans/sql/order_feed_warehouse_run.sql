SELECT strftime(processed_timestamp AT TIME ZONE 'UTC', '%Y%m%d')::INT AS date_key,
       count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
       sum(total_amount)::DECIMAL(18, 2) AS total_revenue, {{ mean_in_cents }} AS avg_order_value
FROM (SELECT *, amount AS total_amount FROM {{ quality_gate_load }})
GROUP BY date_key
