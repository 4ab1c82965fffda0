SELECT incident_type, entity_id, event_time, detected_at, detection_latency_ms FROM earliest_incidents
