SELECT seq, arrived_at, sensor_id, zone, event_time, pm25, pm10, no2, aqi, date_trunc('hour', event_time) AS hour_start
FROM checked_records
WHERE topic = 'air_quality' AND len(errors) = 0
