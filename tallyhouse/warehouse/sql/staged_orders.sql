SELECT order_id, customer_name, coalesce(country, 'Unknown') AS country, product_name, category,
       quantity, unit_price, total_amount, lower(status) AS status, order_day AS order_date
FROM {{ enriched_orders }}
WHERE order_id IS NOT NULL
