-- Pings with the number of their run, and the distance from the run's previous ping.
WITH paired AS (
    SELECT *, lag({lat: lat, lon: lon}) OVER w AS previous,
           (event_time <= lag(event_time) OVER w + INTERVAL 10 MINUTE) IS NOT TRUE AS opens
    FROM bus_pings
    WINDOW w AS (PARTITION BY bus_id, route_id ORDER BY event_time, seq)
)
SELECT *, sum(opens::INT) OVER (PARTITION BY bus_id, route_id ORDER BY event_time, seq) AS run,
       if(opens, 0, metres_between(previous, p)) AS step_metres
FROM paired p
