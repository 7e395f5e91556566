SELECT *
FROM raw_orders
WHERE order_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY load_date DESC, status DESC NULLS LAST, order_date DESC NULLS LAST,
             total_amount DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
             customer_id DESC NULLS LAST, product_id DESC NULLS LAST
)
