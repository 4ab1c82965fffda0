-- The well-formed records of the four device feeds, with their device and the keys that their feed requires.
SELECT *, CASE topic WHEN 'bus_gps' THEN bus_id WHEN 'air_quality' THEN sensor_id WHEN 'smart_meters' THEN meter_id
                     ELSE junction_id END AS device
FROM decoded_records
JOIN (
    VALUES ('bus_gps', ['bus_id', 'route_id', 'lat', 'lon', 'speed_kmh', 'occupancy_pct', 'timestamp']),
           ('air_quality', ['sensor_id', 'zone', 'pm25', 'pm10', 'no2', 'aqi', 'timestamp']),
           ('smart_meters', ['meter_id', 'ward_id', 'kwh_reading', 'voltage', 'power_factor', 'timestamp']),
           ('traffic_signals', ['junction_id', 'zone', 'vehicle_count', 'avg_wait_sec', 'signal_phase', 'timestamp'])
) AS feeds(topic, required) USING (topic)
WHERE doc IS NOT NULL
