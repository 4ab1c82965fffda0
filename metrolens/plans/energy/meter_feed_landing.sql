SELECT seq,
       CASE WHEN doc IS NULL THEN 'malformed'
            WHEN ward_id IS NULL OR event_time IS NULL OR kwh_reading IS NULL OR voltage IS NULL OR power_factor IS NULL
            THEN 'incomplete' ELSE 'complete' END AS status,
       meter_id, ward_id, kwh_reading, voltage, power_factor, event_time
FROM decoded_records
WHERE topic = 'smart_meters'
