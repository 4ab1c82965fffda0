SELECT * FROM meter_readings WHERE meter_id IS NOT NULL AND NOT is_superseded
