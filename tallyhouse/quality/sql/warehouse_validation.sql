WITH orders AS {{ enriched_orders }},
customers AS {{ revenue_by_customer }},
categories AS {{ revenue_by_category }},
measured (table_name, column_name, rule, actual) AS (
    SELECT 'orders_enriched',
           unnest([NULL, 'order_id', 'customer_name', 'total_amount', 'quantity', 'status',
                   'order_date']),
           unnest(['row_count', 'no_nulls', 'no_nulls', 'non_negative', 'non_negative',
                   'allowed_values', 'freshness']),
           unnest([count(*), count(*) - count(order_id), count(*) - count(customer_name),
                   count(*) FILTER (total_amount < 0), count(*) FILTER (quantity < 0),
                   count(*) FILTER (status NOT IN ('pending', 'shipped', 'delivered')),
                   DATE '2025-07-01' - max(order_day)])
    FROM orders
    UNION ALL
    SELECT 'revenue_by_customer', unnest([NULL, 'customer_name', 'total_revenue', 'as_of_date']),
           unnest(['row_count', 'no_nulls', 'non_negative', 'freshness']),
           unnest([count(*), count(*) - count(customer_name), count(*) FILTER (total_revenue < 0),
                   DATE '2025-07-01' - max(as_of_date)])
    FROM customers
    UNION ALL
    SELECT 'revenue_by_category', unnest([NULL, 'category', 'total_revenue']),
           unnest(['row_count', 'no_nulls', 'non_negative']),
           unnest([count(*), count(*) - count(category), count(*) FILTER (total_revenue < 0)])
    FROM categories
)
SELECT *, CASE rule
    WHEN 'row_count' THEN actual >= 1
    WHEN 'freshness' THEN coalesce(actual <= if(column_name = 'order_date', 365, 7), false)
    ELSE actual = 0
END AS passed
FROM measured
