-- The pings whose next kilometre is predicted, and how long it took.
WITH measured AS (
    SELECT *, sum(step_metres) OVER (PARTITION BY bus_id, route_id, run ORDER BY event_time, seq) AS mileage
    FROM pings_in_runs
)
SELECT p.seq, bus_id, route_id, min(epoch_us(later.event_time) - epoch_us(p.event_time)) / 1e6 AS actual_seconds
FROM measured p JOIN measured later USING (bus_id, route_id, run)
WHERE later.mileage - p.mileage >= 1000 AND p.event_time::DATE = (SELECT max(event_time)::DATE FROM bus_pings)
GROUP BY ALL
