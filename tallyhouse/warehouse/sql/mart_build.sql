SELECT if(grouping(category) = 1, 'revenue_by_customer', 'revenue_by_category') AS mart,
       customer_name, country, category, count(*) AS order_count,
       sum(total_amount)::DECIMAL(18, 2) AS total_revenue,
       {{ mean_in_cents }} AS avg_order_value, DATE '2025-07-01' AS as_of_date
FROM {{ fact_orders_by_name }} f
LEFT JOIN {{ numbered_customers }} c USING (customer_key)
LEFT JOIN {{ numbered_products }} p USING (product_key)
GROUP BY GROUPING SETS ((customer_name, country), (category))
