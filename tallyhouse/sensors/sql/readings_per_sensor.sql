SELECT sensor_id, count(*) AS reading_count, min(event_time) AS first_event,
       max(event_time) AS last_event
FROM sensor_readings
GROUP BY sensor_id
