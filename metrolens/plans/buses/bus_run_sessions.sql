SELECT bus_id, route_id, min(event_time) AS run_start, max(event_time) AS run_end, count(*) AS pings,
       sum(step_metres) AS distance_metres, avg(speed_kmh) AS mean_speed_kmh, max(occupancy_pct) AS peak_occupancy_pct
FROM pings_in_runs
GROUP BY bus_id, route_id, run
