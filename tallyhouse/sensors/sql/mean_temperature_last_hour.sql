SELECT sensor_id, count(*) AS reading_count, avg(temperature) AS avg_temperature
FROM sensor_readings
WHERE isfinite(temperature)
  AND event_time >= TIMESTAMPTZ '2025-06-30 23:00:00+00'
  AND event_time < TIMESTAMPTZ '2025-07-01 00:00:00+00'
GROUP BY sensor_id
