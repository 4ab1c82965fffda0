SELECT route_id, date_trunc('hour', event_time) AS hour_start, route_name, count(*) AS pings,
       count(DISTINCT bus_id) AS buses, avg(speed_kmh) AS mean_speed_kmh, avg(occupancy_pct) AS mean_occupancy_pct,
       count(*) FILTER (occupancy_pct >= 90) AS crowded_pings
FROM bus_pings LEFT JOIN route_table_latest USING (route_id)
GROUP BY ALL
