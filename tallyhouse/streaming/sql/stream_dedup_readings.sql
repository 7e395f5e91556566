SELECT sensor_id, location, temperature, humidity, event_time, min(reading_id) AS reading_id
FROM sensor_readings
GROUP BY ALL
