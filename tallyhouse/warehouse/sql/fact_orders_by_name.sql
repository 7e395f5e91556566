SELECT order_id, customer_key, product_key, quantity, unit_price, total_amount, status, order_date
FROM {{ staged_orders }} s
LEFT JOIN {{ numbered_customers }} c USING (customer_name)
LEFT JOIN {{ numbered_products }} p USING (product_name)
