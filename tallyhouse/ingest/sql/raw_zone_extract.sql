WITH measured (table_name, row_count, null_cells, text_chars) AS (
    SELECT 'raw_orders', count(*), sum(list_sum([(x)::INT FOR x IN [
               order_id IS NULL, customer_id IS NULL, product_id IS NULL, quantity IS NULL,
               unit_price IS NULL, total_amount IS NULL, status IS NULL, order_date IS NULL]])),
           sum(length(status))
    FROM raw_orders
    UNION ALL
    SELECT 'shop_customers', count(*), 3 * count(*) - count(name) - count(email) - count(country),
           sum(length(concat(name, email, country)))
    FROM shop_customers
    UNION ALL
    SELECT 'shop_products', count(*), 2 * count(*) - count(name) - count(category),
           sum(length(concat(name, category)))
    FROM shop_products
)
SELECT table_name, DATE '2025-07-01' AS extract_date, row_count,
       coalesce(null_cells, 0)::BIGINT AS null_cells, coalesce(text_chars, 0)::BIGINT AS text_chars,
       0::BIGINT AS differing_rows
FROM measured
