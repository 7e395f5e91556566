SELECT sensor_id, time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, count(*) AS reading_count,
       avg(temperature) FILTER (isfinite(temperature)) AS avg_temperature,
       avg(humidity) FILTER (isfinite(humidity)) AS avg_humidity
FROM sensor_readings
WHERE stored_at <= event_time + INTERVAL 10 MINUTE
GROUP BY sensor_id, window_start
