SELECT *, epoch_ms(date_trunc('millisecond', event_time)) AS ms, floor(lat * 256)::INT AS cell_y,
       floor(lon * 256)::INT AS cell_x
FROM valid_bus_records
WHERE bus_id IS NOT NULL AND route_id IS NOT NULL
