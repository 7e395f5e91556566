SELECT sensor_id, reading_id, location, temperature, humidity, event_time,
       count(*) OVER (PARTITION BY sensor_id) AS readings_seen
FROM sensor_readings
WHERE sensor_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY event_time DESC, reading_id DESC) = 1
