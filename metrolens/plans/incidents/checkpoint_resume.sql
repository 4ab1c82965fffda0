SELECT incident_type, entity_id, zone, event_time, aqi, avg_wait_sec
FROM incident_union
WHERE incident_type != 'BUS_BUNCHING'
UNION ALL
SELECT 'BUS_BUNCHING', route_id, NULL, event_time, NULL, NULL FROM bunching_by_scope WHERE scope = 'resumed'
