WITH judged AS (
    SELECT batch_id, count(*) AS row_count, list_filter([
        if(min(amount) < 0.01 OR max(amount) > 100000, 'amount_between', NULL),
        if(count(amount) < count(*), 'amount_not_null', NULL),
        if(min(customer_id) < 1, 'customer_id_between', NULL),
        if(count(customer_id) < count(*), 'customer_id_not_null', NULL),
        if(count(order_id) < count(*), 'order_id_not_null', NULL),
        if(count(DISTINCT order_id) < count(order_id), 'order_id_unique', NULL),
        if(count(*) > 1000000, 'row_count_between', NULL)
    ], lambda name: name IS NOT NULL) AS failed
    FROM order_batches
    GROUP BY batch_id
)
SELECT batch_id, row_count, 11 AS evaluated, (11 - len(failed))::INT AS successful,
       len(failed)::INT AS unsuccessful, failed AS failed_expectations, len(failed) = 0 AS success
FROM judged
