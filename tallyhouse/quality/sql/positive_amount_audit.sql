SELECT order_id, total_amount
FROM raw_orders
WHERE order_id IS NOT NULL AND status <> 'cancelled' AND total_amount <= 0
