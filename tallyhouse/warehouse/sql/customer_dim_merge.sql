SELECT customer_id, 'Customer_' || customer_id AS customer_name,
       coalesce(
           min(processed_timestamp)
               FILTER (processed_timestamp >= TIMESTAMPTZ '2025-06-01 00:00:00+00'),
           min(processed_timestamp)
       ) AS join_date,
       true AS is_current
FROM order_batches
WHERE customer_id IS NOT NULL
GROUP BY customer_id
