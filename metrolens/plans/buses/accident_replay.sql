WITH counted AS (
    SELECT * FROM bus_pings QUALIFY seq = min(seq) OVER (PARTITION BY bus_id, event_time)
), stops AS (
    SELECT * FROM counted
    WINDOW w AS (PARTITION BY bus_id ORDER BY event_time)
    QUALIFY speed_kmh = 0 AND lag(speed_kmh) OVER w >= 45 AND lag(event_time) OVER w >= event_time - INTERVAL 60 SECOND
)
SELECT s.seq AS stop_seq, p.seq, s.bus_id AS stop_bus_id, p.bus_id, p.route_id, p.speed_kmh,
       (epoch_us(p.event_time) - epoch_us(s.event_time)) / 1e6 AS offset_seconds,
       metres_between(s, p) AS distance_metres
FROM stops s
JOIN counted p ON p.event_time BETWEEN s.event_time - INTERVAL 5 MINUTE AND s.event_time + INTERVAL 5 MINUTE
WHERE distance_metres <= 500
