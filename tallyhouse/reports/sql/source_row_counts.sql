SELECT 'raw_orders' AS table_name, count(*) AS row_count FROM raw_orders
UNION ALL SELECT 'shop_customers', count(*) FROM shop_customers
UNION ALL SELECT 'shop_products', count(*) FROM shop_products
