SELECT row_number() OVER (
           ORDER BY order_id NULLS LAST, customer_name NULLS LAST, country NULLS LAST,
                    product_name NULLS LAST, category NULLS LAST, quantity NULLS LAST,
                    total_amount NULLS LAST, status NULLS LAST
       ) AS position,
       order_id, customer_name, country, product_name, category, quantity, total_amount, status
FROM {{ enriched_orders }}
QUALIFY position BETWEEN 401 AND 600
