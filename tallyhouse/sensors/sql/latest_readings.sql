SELECT * EXCLUDE (stored_at),
       row_number() OVER (
           PARTITION BY sensor_id ORDER BY event_time DESC, reading_id DESC
       )::INT AS sensor_position,
       if(row_number() OVER everywhere <= 5, row_number() OVER everywhere, NULL)::INT
           AS overall_position
FROM sensor_readings
WINDOW everywhere AS (ORDER BY event_time DESC, reading_id DESC)
QUALIFY sensor_position <= 5
