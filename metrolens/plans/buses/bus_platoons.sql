WITH RECURSIVE positions AS (
    SELECT *, date_trunc('minute', event_time) AS minute_start
    FROM bus_pings
    QUALIFY row_number() OVER (PARTITION BY route_id, minute_start, bus_id ORDER BY event_time DESC, seq DESC) = 1
), links AS (
    SELECT a.seq AS here, b.seq AS there
    FROM positions a JOIN positions b USING (route_id, minute_start)
    WHERE metres_between(a, b) <= 200
), joined(origin, member) AS (
    SELECT here, there FROM links UNION SELECT origin, there FROM joined JOIN links ON here = member
)
SELECT p.route_id, p.minute_start, p.bus_id, min(m.bus_id) AS platoon_id, count(*) AS platoon_size
FROM joined JOIN positions p ON p.seq = origin JOIN positions m ON m.seq = member
GROUP BY ALL
HAVING count(*) > 1
