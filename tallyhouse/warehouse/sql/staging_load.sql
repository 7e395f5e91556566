SELECT batch_id AS BATCH_ID, order_id AS ORDER_ID, customer_id AS CUSTOMER_ID, amount AS AMOUNT,
       processed_timestamp AS PROCESSED_TIMESTAMP,
       TIMESTAMPTZ '2025-07-01 00:00:00+00' AS LOADED_AT
FROM order_batches
