-- The dense standing pings, each with the least seq that steps of 25 metres lead to.
WITH RECURSIVE standing AS (
    SELECT * FROM bus_pings WHERE speed_kmh = 0 QUALIFY seq = min(seq) OVER (PARTITION BY bus_id, event_time)
), near AS (
    SELECT a.seq AS here, b.seq AS there
    FROM standing a JOIN standing b ON b.lat BETWEEN a.lat - 0.0003 AND a.lat + 0.0003
    WHERE metres_between(a, b) <= 25
    QUALIFY count(*) OVER (PARTITION BY a.seq) >= 5
), links AS (
    SELECT * FROM near WHERE there IN (SELECT here FROM near)
), joined(origin, member) AS (
    SELECT here, here FROM links GROUP BY here HAVING here = min(there)
    UNION
    SELECT origin, there FROM joined JOIN links ON here = member
)
SELECT * FROM (SELECT member AS seq, min(origin) AS stop_id FROM joined GROUP BY member) JOIN standing USING (seq)
