-- The air and bus records, each with its list of [error type, reason].
WITH keyed AS (
    SELECT *, list_filter(
        CASE topic WHEN 'air_quality' THEN ['sensor_id', 'zone', 'pm25', 'pm10', 'no2', 'aqi', 'timestamp']
                   ELSE ['bus_id', 'route_id', 'lat', 'lon', 'speed_kmh', 'occupancy_pct', 'timestamp'] END,
        lambda name: NOT list_contains(json_keys(doc), name)) AS missing
    FROM decoded_records
    WHERE topic IN ('air_quality', 'bus_gps')
)
SELECT *, list_filter(CASE
    WHEN doc IS NULL THEN [['MALFORMED_JSON', 'Payload is not a JSON object']]
    WHEN len(missing) > 0 THEN [['MISSING_FIELD', 'Missing fields: ' || array_to_string(missing, ', ')]]
    WHEN topic = 'air_quality' THEN [
        CASE WHEN json_type(doc, '$.aqi') = 'NULL' THEN ['NULL_AQI', 'AQI value is null']
             WHEN (aqi BETWEEN 0 AND 500) IS NOT TRUE THEN ['AQI_OUT_OF_RANGE', 'AQI must be between 0 and 500'] END,
        if(pm25 >= 0, NULL, ['POLLUTANT_OUT_OF_RANGE', 'pm25 must be non-negative']),
        if(pm10 >= 0, NULL, ['POLLUTANT_OUT_OF_RANGE', 'pm10 must be non-negative']),
        if(no2 >= 0, NULL, ['POLLUTANT_OUT_OF_RANGE', 'no2 must be non-negative']),
        if(event_time IS NOT NULL, NULL, ['INVALID_TIMESTAMP', 'timestamp must be ISO-8601'])]
    ELSE [
        if(lat BETWEEN -90 AND 90, NULL, ['IMPOSSIBLE_GPS', 'Latitude must be between -90 and 90']),
        if(lon BETWEEN -180 AND 180, NULL, ['IMPOSSIBLE_GPS', 'Longitude must be between -180 and 180']),
        if(speed_kmh BETWEEN 0 AND 160, NULL, ['SPEED_OUT_OF_RANGE', 'speed_kmh must be between 0 and 160']),
        if(occupancy_pct BETWEEN 0 AND 100, NULL,
            ['OCCUPANCY_OUT_OF_RANGE', 'occupancy_pct must be between 0 and 100']),
        if(event_time IS NOT NULL, NULL, ['INVALID_TIMESTAMP', 'timestamp must be ISO-8601'])]
    END, lambda failure: failure IS NOT NULL) AS errors
FROM keyed
