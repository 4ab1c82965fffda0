SELECT seq, coalesce(nullif(record_key, ''), route_id) AS lookup_key, bus_id, route_id, lat, lon, speed_kmh,
       occupancy_pct, event_time, arrived_at
FROM checked_records
WHERE topic = 'bus_gps' AND len(errors) = 0
