WITH source AS {{ enriched_orders }},
staged AS {{ staged_orders }},
customers AS {{ numbered_customers }},
products AS {{ numbered_products }},
facts AS {{ fact_orders_by_name }},
marts AS {{ mart_build }},
cells (model, column_name, cell) AS (
    SELECT 'orders_enriched', unnest(['order_id', 'customer_name', 'total_amount', 'status']),
           unnest([order_id::TEXT, customer_name, total_amount::TEXT, status]) FROM source
    UNION ALL
    SELECT 'stg_orders_enriched', unnest(['order_id', 'customer_name', 'total_amount', 'status']),
           unnest([order_id::TEXT, customer_name, total_amount::TEXT, status]) FROM staged
    UNION ALL
    SELECT 'dim_customer', unnest(['customer_key', 'customer_name']),
           unnest([customer_key::TEXT, customer_name]) FROM customers
    UNION ALL
    SELECT 'dim_product', unnest(['product_key', 'product_name']),
           unnest([product_key::TEXT, product_name]) FROM products
    UNION ALL
    SELECT 'fact_orders', unnest(['order_id', 'customer_key', 'product_key', 'total_amount']),
           unnest([order_id::TEXT, customer_key::TEXT, product_key::TEXT, total_amount::TEXT])
    FROM facts
    UNION ALL
    SELECT mart, unnest(['customer_name', 'category']), unnest([customer_name, category]) FROM marts
),
counted AS (SELECT *, count(*) AS copies FROM cells GROUP BY ALL),
declared (model, column_name, tests) AS (
    VALUES ('orders_enriched', 'order_id', ['not_null', 'unique']),
           ('orders_enriched', 'customer_name', ['not_null']),
           ('orders_enriched', 'total_amount', ['not_null']),
           ('orders_enriched', 'status', ['accepted_values']),
           ('stg_orders_enriched', 'order_id', ['not_null', 'unique']),
           ('stg_orders_enriched', 'customer_name', ['not_null']),
           ('stg_orders_enriched', 'total_amount', ['not_null']),
           ('stg_orders_enriched', 'status', ['accepted_values']),
           ('dim_customer', 'customer_key', ['not_null', 'unique']),
           ('dim_customer', 'customer_name', ['not_null']),
           ('dim_product', 'product_key', ['not_null', 'unique']),
           ('dim_product', 'product_name', ['not_null']),
           ('fact_orders', 'order_id', ['not_null', 'unique']),
           ('fact_orders', 'customer_key', ['not_null', 'relationships']),
           ('fact_orders', 'product_key', ['not_null', 'relationships']),
           ('fact_orders', 'total_amount', ['not_null', 'positive']),
           ('revenue_by_customer', 'customer_name', ['not_null', 'unique']),
           ('revenue_by_category', 'category', ['not_null', 'unique'])
),
members AS (SELECT column_name, cell, true AS is_member FROM counted WHERE model LIKE 'dim%')
SELECT model, column_name, test,
       coalesce(sum(CASE
           WHEN cell IS NULL THEN if(test = 'not_null', copies, 0)
           WHEN test = 'unique' AND copies > 1 THEN 1
           WHEN test = 'accepted_values' AND cell NOT IN ('pending', 'shipped', 'delivered') THEN 1
           WHEN test = 'relationships' AND is_member IS NULL THEN copies
           WHEN test = 'positive' AND try_cast(cell AS DOUBLE) <= 0 THEN copies
       END), 0)::BIGINT AS failures,
       failures = 0 AS passed
FROM (SELECT model, column_name, unnest(tests) AS test FROM declared) d
LEFT JOIN counted USING (model, column_name)
LEFT JOIN members USING (column_name, cell)
GROUP BY model, column_name, test
