SELECT order_id, coalesce(customer_name, 'Unknown') AS customer_name,
       coalesce(country, 'Unknown') AS country, coalesce(product_name, 'Unknown') AS product_name,
       coalesce(category, 'Unknown') AS category,
       quantity, unit_price, total_amount, status, order_date
FROM {{ enriched_orders }}
