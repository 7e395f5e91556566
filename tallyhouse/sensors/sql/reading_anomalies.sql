SELECT reading_id, sensor_id, event_time, temperature, avg(temperature) OVER w AS sensor_mean,
       stddev_pop(temperature) OVER w AS sensor_stddev,
       (temperature - sensor_mean) / nullif(sensor_stddev, 0) AS z_score
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND isfinite(temperature)
WINDOW w AS (PARTITION BY sensor_id)
QUALIFY round(abs(z_score), 10) > 3
