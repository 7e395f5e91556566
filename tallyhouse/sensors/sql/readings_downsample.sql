WITH long_form AS (
    SELECT sensor_id, location, event_time AT TIME ZONE 'UTC' AS utc_time,
           unnest(['temperature', 'humidity']) AS field, unnest([temperature, humidity]) AS value
    FROM sensor_readings
),
bucketed AS (SELECT *, unnest(['hour', 'day']) AS grain FROM long_form WHERE isfinite(value))
SELECT grain, sensor_id, location, field,
       date_trunc(grain, utc_time) AT TIME ZONE 'UTC' AS bucket_start, count(*) AS value_count,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM bucketed
GROUP BY ALL
