SELECT *
FROM order_batches
WHERE batch_id IN (SELECT batch_id FROM {{ batch_expectations }} WHERE success)
