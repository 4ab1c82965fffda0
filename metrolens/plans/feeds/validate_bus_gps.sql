SELECT seq, bus_id, route_id, lat, lon, speed_kmh, occupancy_pct, "timestamp", event_time,
       coalesce(array_to_string(list_transform(errors, lambda failure: failure[1]), ','), '') AS error_types
FROM checked_records
WHERE topic = 'bus_gps'
