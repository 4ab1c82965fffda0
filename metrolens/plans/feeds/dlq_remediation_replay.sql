WITH limits(original_topic, field, lowest, highest) AS (
    VALUES ('air_quality', 'aqi', 0, 500), ('air_quality', 'pm25', 0, NULL), ('air_quality', 'pm10', 0, NULL),
           ('air_quality', 'no2', 0, NULL), ('bus_gps', 'lat', -90, 90), ('bus_gps', 'lon', -180, 180),
           ('bus_gps', 'speed_kmh', 0, 160), ('bus_gps', 'occupancy_pct', 0, 100)
), numbers AS (
    SELECT *, json_type(event, '$.' || field) AS kind, json_extract_string(event, '$.' || field) AS written,
           kind = 'VARCHAR' AND regexp_full_match(written, '-?[0-9]+(\.[0-9]+)?') AS repaired,
           CASE WHEN repaired OR kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN try_cast(written AS DOUBLE) END AS number
    FROM readable_envelopes JOIN limits USING (original_topic)
), in_range AS (
    SELECT seq, original_topic, event, string_agg(field, ',' ORDER BY field) FILTER (repaired) AS repaired_fields,
           if(original_topic = 'bus_gps', '$.bus_id', '$.sensor_id') AS device,
           json_extract_string(event, '$.timestamp') AS written_time
    FROM numbers
    WHERE isfinite(number) AND number BETWEEN lowest AND coalesce(highest, number)
    GROUP BY seq, original_topic, event
    HAVING count(*) = 4 AND bool_or(repaired)
), recovered AS (
    SELECT *, json_extract_string(event, device) AS device_id,
           make_timestamp(epoch_us(try_cast(
               regexp_replace(written_time, '(:\d\d:\d\d(\.\d+)?)$', '\1Z') AS TIMESTAMPTZ))) AS event_time
    FROM in_range
    WHERE json_type(event, device) = 'VARCHAR'
      AND json_exists(event, if(original_topic = 'bus_gps', '$.route_id', '$.zone'))
      AND regexp_full_match(written_time, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                                          || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?')
)
SELECT original_topic, device_id, event_time, min(seq) AS first_seq, count(*) AS envelopes,
       arg_min(repaired_fields, seq) AS repaired_fields
FROM recovered
WHERE event_time IS NOT NULL
GROUP BY original_topic, device_id, event_time
