SELECT order_id, customer_name, customer_email, country, product_name, category,
       quantity, unit_price, total_amount, status, order_date
FROM {{ enriched_orders }}
