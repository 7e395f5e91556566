WITH filled AS (
    SELECT 'raw_orders' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM raw_orders
    UNION ALL BY NAME
    SELECT 'shop_customers' AS table_name, count(*) AS total_rows, count(COLUMNS(*))
    FROM shop_customers
    UNION ALL BY NAME
    SELECT 'shop_products' AS table_name, count(*) AS total_rows, count(COLUMNS(*))
    FROM shop_products
)
SELECT table_name, column_name, total_rows, total_rows - filled_rows AS null_count,
       null_count / nullif(total_rows, 0) AS null_rate
FROM (
    UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, total_rows))
    INTO NAME column_name VALUE filled_rows
)
