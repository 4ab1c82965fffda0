WITH signs AS (
    SELECT 'smart_meters' AS feed, meter_id AS device_id, event_time FROM meter_readings
    UNION SELECT 'air_quality', sensor_id, event_time FROM air_readings
)
SELECT feed, device_id, event_time AS last_seen,
       lead(event_time) OVER (PARTITION BY feed, device_id ORDER BY event_time) AS resumed_at
FROM signs
WHERE device_id IS NOT NULL
QUALIFY coalesce(resumed_at, max(event_time) OVER (PARTITION BY feed)) > event_time + INTERVAL 2 HOUR
