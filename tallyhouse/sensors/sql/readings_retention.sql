SELECT (event_time AT TIME ZONE 'UTC')::DATE AS event_day, count(*) AS rows_before,
       count(*) FILTER (expired) AS rows_purged, count(*) FILTER (NOT expired) AS rows_kept,
       min(event_time) FILTER (NOT expired) AS oldest_kept
FROM (SELECT *, event_time < TIMESTAMPTZ '2025-06-23 18:30:00+00' AS expired FROM sensor_readings)
GROUP BY event_day
