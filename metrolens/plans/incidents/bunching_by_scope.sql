-- Bunching alerts for each scope of bus_comparisons, found by walking every pair from one check to the next.
WITH RECURSIVE numbered AS (
    SELECT *, count(*) FILTER (distance_metres > 200) OVER w AS episode, lead(ms) OVER w AS until_ms
    FROM bus_comparisons
    WINDOW w AS (PARTITION BY scope, route_id, bus_id_1, bus_id_2 ORDER BY turn)
), together AS (
    SELECT *, dense_rank() OVER (ORDER BY scope, route_id, bus_id_1, bus_id_2, episode) AS spell
    FROM numbered
    WHERE distance_metres <= 200
), armings(spell, deadline) AS (
    SELECT spell, min(ms) + 300000 FROM together GROUP BY spell
    UNION ALL
    SELECT a.spell, t.until_ms + 300000
    FROM armings a JOIN together t ON t.spell = a.spell
    WHERE t.ms <= a.deadline + 30000 AND t.until_ms > a.deadline + 30000 AND t.ms - t.age_ms < a.deadline - 90000
)
SELECT scope, route_id, bus_id_1, bus_id_2, make_timestamp(deadline * 1000) AS event_time,
       round(distance_metres, 1) AS distance_metres
FROM armings JOIN together USING (spell)
WHERE ms <= deadline + 30000 AND (until_ms <= deadline + 30000) IS NOT TRUE AND ms - age_ms >= deadline - 90000
  AND deadline + 30000 < (SELECT max(ms) FROM bus_pings)
