WITH measured (check_name, evaluated, matching, least_share) AS (
    SELECT 'email_pattern', count(email),
           count(*) FILTER (regexp_full_match(email, '[\w.+-]+@[\w.+-]+\.[A-Za-z]{2,}')), 1
    FROM shop_customers
    UNION ALL
    SELECT 'country_pattern', count(country),
           count(*) FILTER (regexp_full_match(country, '[A-Z][A-Z]')), 1
    FROM shop_customers
    UNION ALL
    SELECT 'landed_after_order', count(order_date),
           count(*) FILTER (load_date > (order_date AT TIME ZONE 'UTC')::DATE), 1
    FROM raw_orders
    UNION ALL
    SELECT 'order_id_unique_ratio', count(order_id), count(DISTINCT order_id), 0.95 FROM raw_orders
    UNION ALL
    SELECT 'name_unique_ratio', count(name), count(DISTINCT name), 0.95 FROM shop_customers
)
SELECT check_name, evaluated, matching, matching / nullif(evaluated, 0) AS ratio,
       matching >= least_share * evaluated AS passed
FROM measured
