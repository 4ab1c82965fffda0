-- Every incident with its details, detected at the first moment at which the feeds could have revealed it.
WITH known AS (
    SELECT 'AQI_EMERGENCY' AS incident_type, e.sensor_id AS entity_id, e.zone, e.event_time, arrived_at,
           to_json({aqi: e.aqi, threshold: 300}) AS details
    FROM aqi_emergency e JOIN air_readings USING (seq)
    UNION ALL
    SELECT 'TRAFFIC_GRIDLOCK', g.junction_id, g.zone, g.event_time, arrived_at,
           to_json({avg_wait_sec: g.avg_wait_sec, consecutive_cycles: 3})
    FROM traffic_gridlock g JOIN signal_readings USING (seq)
    UNION ALL
    SELECT 'BUS_BUNCHING', route_id, NULL, event_time,
           (SELECT min(arrived_at) FROM bus_pings p WHERE p.ms > epoch_ms(b.event_time) + 30000),
           to_json(struct_pack(bus_id_1, bus_id_2, distance_metres, duration_seconds := 300, route_id := route_id))
    FROM bus_bunching b
)
SELECT *, date_trunc('millisecond', arrived_at) AS detected_at,
       greatest(epoch_ms(detected_at) - epoch_ms(event_time), 0) AS detection_latency_ms
FROM known
