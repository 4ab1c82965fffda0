SELECT 'AQI_EMERGENCY' AS incident_type, sensor_id AS entity_id, zone, event_time, aqi, 300 AS threshold
FROM aqi_emergency
UNION ALL BY NAME
SELECT 'TRAFFIC_GRIDLOCK' AS incident_type, junction_id AS entity_id, zone, event_time, avg_wait_sec,
       3 AS consecutive_cycles
FROM traffic_gridlock
UNION ALL BY NAME
SELECT 'BUS_BUNCHING' AS incident_type, route_id AS entity_id, event_time, bus_id_1, bus_id_2, distance_metres,
       300 AS duration_seconds
FROM bus_bunching
