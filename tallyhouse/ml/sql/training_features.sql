WITH examples AS (
    SELECT order_id, if(order_id % 5 = 0, 'test', 'train') AS split, category, country, quantity,
           total_amount::DOUBLE AS target
    FROM {{ enriched_orders }}
    WHERE total_amount IS NOT NULL AND quantity > 0
),
fitted AS (
    SELECT list_sort(list(DISTINCT category), 'ASC', 'NULLS LAST') AS categories,
           list_sort(list(DISTINCT country), 'ASC', 'NULLS LAST') AS countries,
           avg(quantity) AS mean, coalesce(nullif(stddev_pop(quantity), 0), 1) AS scale
    FROM examples
    WHERE split = 'train'
)
SELECT * EXCLUDE (target),
       list_position((SELECT categories FROM fitted), category) - 1 AS category_index,
       list_position((SELECT countries FROM fitted), country) - 1 AS country_index,
       (quantity - (SELECT mean FROM fitted)) / (SELECT scale FROM fitted) AS quantity_scaled,
       target
FROM examples
