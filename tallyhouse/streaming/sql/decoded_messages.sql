WITH parsed AS (
    SELECT DISTINCT *, if(json_valid(msg_value), msg_value, NULL)::JSON AS body FROM sensor_messages
),
stamped AS (
    SELECT *, regexp_extract(
        body ->> 'timestamp',
        '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)(Z|[+-]\d\d:\d\d)?$',
        ['clock', 'zone']
    ) AS stamp
    FROM parsed
)
SELECT topic_partition, msg_offset, msg_key, body,
       if(json_type(body, 'sensor_id') = 'VARCHAR', body ->> 'sensor_id', NULL) AS sensor_id,
       if(json_type(body, 'location') = 'VARCHAR', body ->> 'location', NULL) AS location,
       try_cast((body -> 'temperature')::TEXT AS DOUBLE) AS temperature,
       try_cast((body -> 'humidity')::TEXT AS DOUBLE) AS humidity,
       try_cast(stamp.clock || coalesce(nullif(stamp.zone, ''), 'Z') AS TIMESTAMPTZ) AS event_time,
       list_count([sensor_id, location, temperature::TEXT, humidity::TEXT, event_time::TEXT]) = 5
           AS is_complete
FROM stamped
