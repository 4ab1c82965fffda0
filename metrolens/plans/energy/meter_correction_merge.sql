SELECT meter_id, event_time, seq, ward_id, kwh_reading, voltage, power_factor, count(*) OVER w AS versions,
       first_value(kwh_reading) OVER w AS first_kwh
FROM meter_readings
WHERE meter_id IS NOT NULL
WINDOW w AS (PARTITION BY meter_id, event_time ORDER BY seq)
QUALIFY NOT is_superseded
