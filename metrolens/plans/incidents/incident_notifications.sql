WITH RECURSIVE sent(incident_type, entity_id, notified_at) AS (
    SELECT incident_type, entity_id, min(event_time) FROM incident_union GROUP BY ALL
    UNION ALL
    SELECT incident_type, entity_id, min(event_time)
    FROM sent JOIN incident_union USING (incident_type, entity_id)
    WHERE event_time >= notified_at + INTERVAL 30 MINUTE
    GROUP BY ALL
)
SELECT incident_type, entity_id, notified_at, count(*) AS incidents, max(event_time) AS last_event_time
FROM sent JOIN incident_union USING (incident_type, entity_id)
WHERE event_time >= notified_at AND event_time < notified_at + INTERVAL 30 MINUTE
GROUP BY ALL
