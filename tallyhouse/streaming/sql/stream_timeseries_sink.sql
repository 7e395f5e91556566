SELECT sensor_id, location, date_trunc('second', event_time) AS point_time, temperature, humidity
FROM {{ decoded_messages }}
WHERE is_complete
QUALIFY 1 = row_number() OVER (
    PARTITION BY sensor_id, location, point_time ORDER BY msg_offset DESC, topic_partition DESC
)
