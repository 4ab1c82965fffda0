-- Each ping that has a previous one of its bus, on any route.
SELECT *, metres_between(previous, p) AS distance_metres
FROM (
    SELECT *, lag({seq: seq, event_time: event_time, ms: ms, lat: lat, lon: lon, cell: [cell_y, cell_x]})
              OVER (PARTITION BY bus_id ORDER BY event_time, seq) AS previous
    FROM bus_pings
) p
WHERE previous IS NOT NULL
