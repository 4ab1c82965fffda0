SELECT stop_id, avg(lat) AS lat, avg(lon) AS lon, count(*) AS pings, count(DISTINCT bus_id) AS buses,
       count(DISTINCT route_id) AS routes
FROM pings_at_stops
GROUP BY stop_id
