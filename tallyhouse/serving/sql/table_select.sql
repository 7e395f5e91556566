SELECT order_id, customer_id, quantity, total_amount, status
FROM raw_orders
WHERE quantity > 2 AND total_amount < 500
