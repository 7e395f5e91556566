SELECT order_id, count(*) AS copies,
       count(DISTINCT (customer_id, product_id, quantity, unit_price, total_amount, status,
                       order_date)) AS versions,
       min(load_date) AS first_load, max(load_date) AS last_load
FROM raw_orders
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(*) > 1
