WITH onward AS (
    SELECT seq, first_value(CASE WHEN speed_kmh > 0 THEN {event_time: event_time, lat: lat, lon: lon} END IGNORE NULLS)
                OVER (PARTITION BY bus_id, route_id ORDER BY event_time, seq
                      ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS goal
    FROM bus_pings
), departures AS (
    SELECT stop_id, route_id, event_time,
           CASE WHEN goal.event_time <= event_time + INTERVAL 2 MINUTE
                THEN (floor(degrees(atan2((goal.lon - lon) * cos(radians(lat)), goal.lat - lat)) / 45 + 0.5) + 8) % 8
           END AS heading
    FROM pings_at_stops JOIN onward USING (seq)
    WINDOW w AS (PARTITION BY stop_id, route_id, bus_id ORDER BY event_time)
    QUALIFY (lead(event_time) OVER w <= event_time + INTERVAL 2 MINUTE) IS NOT TRUE
), commonest AS (
    SELECT stop_id, route_id, heading AS usual
    FROM departures
    WHERE heading IS NOT NULL
    GROUP BY stop_id, route_id, heading
    QUALIFY row_number() OVER (PARTITION BY stop_id, route_id ORDER BY count(*) DESC, heading) = 1
), gaps AS (
    SELECT *, (epoch_us(event_time) - lag(epoch_us(event_time)) OVER w) / 1e6 AS gap
    FROM (
        SELECT *, 1 + ((heading - usual + 9) % 8 > 2)::INT AS direction
        FROM departures LEFT JOIN commonest USING (stop_id, route_id)
    )
    WINDOW w AS (PARTITION BY stop_id, route_id, direction ORDER BY event_time)
)
SELECT stop_id, route_id, direction, count(headway) AS headways, avg(headway) AS mean_headway_seconds,
       min(headway) AS shortest_headway_seconds, sum(headway ^ 2) / nullif(2 * sum(headway), 0) AS mean_wait_seconds,
       count(*) - count(headway) AS service_breaks
FROM (SELECT *, CASE WHEN gap <= 3600 THEN gap END AS headway FROM gaps WHERE gap IS NOT NULL)
GROUP BY ALL
