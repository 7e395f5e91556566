SELECT row_number() OVER (ORDER BY customer_name NULLS LAST, country NULLS LAST) AS customer_key, *
FROM (SELECT DISTINCT customer_name, country FROM {{ staged_orders }})
