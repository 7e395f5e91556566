SELECT order_id, c.name AS customer, p.name AS product, category, quantity, o.unit_price,
       total_amount, status, strftime(order_date AT TIME ZONE 'UTC', '%Y-%m-%d') AS order_day
FROM raw_orders o
JOIN shop_customers c USING (customer_id)
JOIN shop_products p USING (product_id)
