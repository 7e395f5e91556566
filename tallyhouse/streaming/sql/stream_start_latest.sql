SELECT consumer_group, msg_key, count(*) AS record_count, min(received_at) AS first_received,
       max(received_at) AS last_received
FROM (SELECT DISTINCT *, unnest(['earliest', 'latest']) AS consumer_group FROM sensor_messages)
WHERE consumer_group = 'earliest' OR received_at >= TIMESTAMPTZ '2025-06-28 00:00:00+00'
GROUP BY consumer_group, msg_key
