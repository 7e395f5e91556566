SELECT 'dim_customer' AS dimension, customer_key AS member_key, customer_name AS member_name,
       country AS attribute
FROM {{ numbered_customers }}
UNION ALL
SELECT 'dim_product', * FROM {{ numbered_products }}
