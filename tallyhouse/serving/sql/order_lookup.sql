SELECT order_id, status IS NOT NULL AS found, customer_name, country, product_name, category,
       quantity, total_amount, status
FROM (SELECT DISTINCT order_id FROM api_requests WHERE order_id IS NOT NULL) wanted
LEFT JOIN {{ enriched_orders }} o USING (order_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY load_date DESC, status DESC, total_amount DESC NULLS LAST, quantity DESC NULLS LAST,
             customer_id DESC NULLS LAST, product_id DESC NULLS LAST
)
