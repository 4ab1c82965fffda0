-- Every ping against the last earlier ping of every other bus on its route, by brute force. The scope 'all' uses all
-- pings, and 'timely' those that were at most 30 seconds behind their route when they arrived. 'resumed' cuts the log
-- into three deliveries, and uses those that are at most 20 minutes behind their route in earlier deliveries.
WITH delivered AS (
    SELECT bus_pings.*, (seq >= first + span // 3)::INT + (seq >= first + 2 * span // 3)::INT AS delivery
    FROM bus_pings, (SELECT min(seq) AS first, max(seq) - min(seq) + 1 AS span FROM bus_gps)
), scoped AS (
    SELECT 'all' AS scope, * FROM bus_pings
    UNION ALL
    SELECT 'timely', * FROM bus_pings QUALIFY ms >= max(ms) OVER (PARTITION BY route_id ORDER BY seq) - 30000
    UNION ALL
    SELECT 'resumed', * EXCLUDE (delivery)
    FROM delivered
    WINDOW earlier AS (PARTITION BY route_id ORDER BY delivery RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY (ms < max(ms) OVER earlier - 1200000) IS NOT TRUE
), turns AS (
    SELECT *, row_number() OVER (PARTITION BY scope, route_id ORDER BY ms, seq) AS turn FROM scoped
), wanted AS (
    SELECT *
    FROM turns JOIN (SELECT DISTINCT route_id, bus_id AS other_bus_id FROM bus_pings) USING (route_id)
    WHERE other_bus_id != bus_id
)
SELECT p.scope, p.seq, q.seq AS other_seq, p.route_id, p.other_bus_id, least(p.bus_id, q.bus_id) AS bus_id_1,
       greatest(p.bus_id, q.bus_id) AS bus_id_2, metres_between(p, q) AS distance_metres, p.ms - q.ms AS age_ms, p.ms,
       p.turn
FROM wanted p
ASOF JOIN turns q ON q.scope = p.scope AND q.route_id = p.route_id AND q.bus_id = p.other_bus_id AND q.turn < p.turn
