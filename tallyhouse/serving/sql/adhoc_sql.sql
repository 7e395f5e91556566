SELECT p.category, c.country, count(*) AS placed_orders,
       count(*) FILTER (status = 'cancelled') AS cancelled_orders,
       sum(total_amount) FILTER (status = 'cancelled')::DECIMAL(18, 2) AS lost_revenue,
       max(r.total_revenue) AS category_revenue
FROM raw_orders
JOIN shop_products p USING (product_id)
LEFT JOIN shop_customers c USING (customer_id)
LEFT JOIN {{ revenue_by_category }} r ON r.category = p.category
GROUP BY p.category, c.country
