SELECT row_number() OVER (ORDER BY product_name NULLS LAST, category NULLS LAST) AS product_key, *
FROM (SELECT DISTINCT product_name, category FROM {{ staged_orders }})
