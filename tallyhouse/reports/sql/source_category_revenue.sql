SELECT category, count(order_id) AS order_count,
       sum(total_amount)::DECIMAL(18, 2) AS total_revenue, avg(total_amount) AS avg_order_value
FROM raw_orders JOIN shop_products USING (product_id)
WHERE status <> 'cancelled'
GROUP BY category
