WITH keys AS (
    SELECT msg_key, count(DISTINCT topic_partition) > 1 AS is_split
    FROM sensor_messages
    GROUP BY msg_key
),
sizes AS (
    SELECT topic_partition, msg_key, count(DISTINCT msg_offset) AS key_records
    FROM sensor_messages
    GROUP BY topic_partition, msg_key
)
SELECT topic_partition, count(DISTINCT msg_offset) AS records, count(*) - records AS redeliveries,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(DISTINCT msg_offset) FILTER (msg_key IS NULL) AS keyless_records,
       count(DISTINCT msg_key) AS key_count, max(key_records) AS busiest_key_records,
       count(DISTINCT msg_key) FILTER (is_split) AS split_keys
FROM sensor_messages
LEFT JOIN keys USING (msg_key)
LEFT JOIN sizes USING (topic_partition, msg_key)
GROUP BY topic_partition
