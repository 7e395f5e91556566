WITH stored AS (
    SELECT *, row_number() OVER (
        PARTITION BY is_reloaded
        ORDER BY order_id NULLS LAST, customer_name NULLS LAST, country NULLS LAST,
                 product_name NULLS LAST, category NULLS LAST, quantity NULLS LAST,
                 total_amount NULLS LAST, status NULLS LAST
    ) AS position
    FROM (SELECT *, unnest([false, true]) AS is_reloaded FROM {{ enriched_orders }})
    WHERE is_reloaded OR load_date < DATE '2025-06-30'
),
asked AS (
    SELECT DISTINCT request_id, endpoint = '/orders' AS wants_page, order_id AS wanted,
           requested_at >= TIMESTAMPTZ '2025-06-30 21:00:00+00' AS is_reloaded
    FROM api_requests
    WHERE endpoint IN ('/orders', '/orders/{order_id}')
),
served AS (
    SELECT request_id, position, total_amount
    FROM asked JOIN stored USING (is_reloaded) WHERE wants_page AND position <= 20
    UNION ALL
    SELECT request_id, position, total_amount
    FROM asked JOIN stored USING (is_reloaded) WHERE NOT wants_page AND wanted = order_id
    QUALIFY position = min(position) OVER (PARTITION BY request_id)
),
answers AS (
    SELECT request_id, count(*) AS size, sum(total_amount) AS amount, max(position) AS position
    FROM served GROUP BY request_id
)
SELECT request_id, if(wants_page OR size IS NOT NULL, 200, 404) AS http_status,
       coalesce(size, 0)::INT AS row_count, amount::DECIMAL(18, 2) AS answer_amount,
       order_id, customer_name, country, product_name, category, quantity, total_amount, status
FROM asked LEFT JOIN answers USING (request_id) LEFT JOIN stored USING (is_reloaded, position)
