WITH links AS (
    SELECT 1 AS relation, o.customer_id AS child_key, c.customer_id AS parent_key
    FROM raw_orders o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
    UNION ALL
    SELECT 2, o.product_id, p.product_id
    FROM raw_orders o LEFT JOIN shop_products p ON o.product_id = p.product_id
    UNION ALL
    SELECT 3, b.customer_id, c.customer_id
    FROM order_batches b LEFT JOIN shop_customers c ON b.customer_id = c.customer_id
),
relations (id, child_table, child_column, parent_table) AS (
    VALUES (1, 'raw_orders', 'customer_id', 'shop_customers'),
           (2, 'raw_orders', 'product_id', 'shop_products'),
           (3, 'order_batches', 'customer_id', 'shop_customers')
)
SELECT child_table, child_column, parent_table, count(relation) AS row_count,
       count(relation) - count(child_key) AS null_keys,
       count(child_key) - count(parent_key) AS unmatched_rows,
       count(DISTINCT child_key) - count(DISTINCT parent_key) AS unmatched_keys,
       null_keys + unmatched_rows AS orphans, orphans = 0 AS strict_passed,
       unmatched_rows = 0 AS relationship_passed
FROM relations LEFT JOIN links ON relation = id
GROUP BY child_table, child_column, parent_table
