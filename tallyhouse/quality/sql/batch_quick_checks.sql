WITH counted AS (
    SELECT batch_id, count(*) AS row_count, count(order_id) AS ids,
           count(DISTINCT [order_id]) AS distinct_ids, count(*) FILTER (amount <= 0) AS amounts,
           count(*) FILTER (customer_id < 1) AS customers
    FROM order_batches
    GROUP BY batch_id
)
SELECT batch_id, row_count, list_filter([
           if(ids < row_count, 'order_id has nulls', NULL),
           'amount <= 0 in ' || nullif(amounts, 0) || ' rows',
           'customer_id < 1 in ' || nullif(customers, 0) || ' rows',
           if(distinct_ids < row_count, 'duplicate order_ids found', NULL)
       ], lambda message: message IS NOT NULL) AS errors,
       len(errors) = 0 AS passed
FROM counted
