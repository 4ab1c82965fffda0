SELECT route_id, bus_id, seq, event_time, lat, lon, speed_kmh, occupancy_pct
FROM bus_pings
QUALIFY seq = max(seq) OVER (PARTITION BY route_id, bus_id)
