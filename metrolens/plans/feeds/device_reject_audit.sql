WITH mentions AS (
    SELECT topic AS feed, if(topic = 'bus_gps', bus_id, sensor_id) AS device_id, arrived_at,
           if(len(errors) = 0, 'valid', 'rejected') AS kind
    FROM checked_records
    UNION ALL
    SELECT original_topic, json_extract_string(event, device), arrived_at, 'earlier'
    FROM (SELECT *, if(original_topic = 'bus_gps', '$.bus_id', '$.sensor_id') AS device FROM readable_envelopes)
    WHERE original_topic IN ('bus_gps', 'air_quality') AND json_type(event, device) = 'VARCHAR'
)
SELECT feed, device_id, count(*) FILTER (kind != 'earlier') AS records,
       count(*) FILTER (kind = 'rejected') AS rejected_records, rejected_records / nullif(records, 0) AS reject_share,
       count(*) FILTER (kind = 'earlier') AS earlier_envelopes,
       max(arrived_at) FILTER (kind != 'valid') AS last_rejected_at
FROM mentions
WHERE device_id IS NOT NULL
GROUP BY feed, device_id
HAVING bool_or(kind != 'valid')
