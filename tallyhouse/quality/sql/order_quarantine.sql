WITH judged AS (
    SELECT *, [
        if(total_amount <> quantity::DECIMAL(20, 0) * unit_price, 'amount_mismatch', NULL),
        if(status NOT IN ('pending', 'shipped', 'delivered', 'cancelled'), 'bad_status', NULL),
        if(count(order_id) OVER (PARTITION BY order_id) > 1, 'duplicate_id', NULL),
        if(order_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR quantity IS NULL
           OR unit_price IS NULL OR total_amount IS NULL OR status IS NULL OR order_date IS NULL,
           'missing_value', NULL),
        if(quantity < 0 OR total_amount < 0, 'negative_value', NULL),
        if(customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers),
           'unknown_customer', NULL),
        if(product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM shop_products),
           'unknown_product', NULL)
    ] AS found
    FROM raw_orders
)
SELECT * EXCLUDE (found), list_filter(found, lambda name: name IS NOT NULL) AS reasons
FROM judged
WHERE list_count(found) > 0
