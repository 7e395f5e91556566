SELECT o.*, c.name AS customer_name, c.email AS customer_email, c.country,
       p.name AS product_name, p.category,
       (o.order_date AT TIME ZONE 'UTC')::DATE AS order_day
FROM raw_orders o
LEFT JOIN shop_customers c USING (customer_id)
LEFT JOIN shop_products p USING (product_id)
WHERE o.status <> 'cancelled'
