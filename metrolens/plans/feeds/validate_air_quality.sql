SELECT seq, sensor_id, zone, pm25, pm10, no2, aqi, "timestamp", event_time,
       coalesce(array_to_string(list_transform(errors, lambda failure: failure[1]), ','), '') AS error_types
FROM checked_records
WHERE topic = 'air_quality'
