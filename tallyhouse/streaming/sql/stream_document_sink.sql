SELECT * EXCLUDE (msg_key, body, is_complete),
       list_sort(list_distinct([
           name FOR name IN json_keys(body)
           IF name NOT IN ('sensor_id', 'location', 'temperature', 'humidity', 'timestamp')
       ])) AS extra_fields
FROM {{ decoded_messages }}
WHERE event_time >= TIMESTAMPTZ '2025-06-24 00:00:00+00'
