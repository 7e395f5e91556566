SELECT reading_id, strftime(event_time AT TIME ZONE 'UTC', '%Y%m%d')::INT AS date_key,
       coalesce(sensor_id, 'Unknown') AS sensor_id, coalesce(location, 'Unknown') AS location,
       temperature, humidity, event_time
FROM sensor_readings
