SELECT incident_type,
       to_json({details: details,
                detected_at: replace(strftime(detected_at, '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000', ''),
                detection_latency_ms: detection_latency_ms,
                entity_id: entity_id,
                event_time: replace(strftime(event_time, '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000', ''),
                incident_type: incident_type,
                zone: zone})::VARCHAR AS payload
FROM earliest_incidents
