WITH delivered AS (
    SELECT *, time_bucket(INTERVAL 12 HOUR, arrived_at) AS delivery_start FROM windowed_air_readings
), clocks AS (
    SELECT delivery_start,
           max(max(event_time)) OVER (ORDER BY delivery_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM delivered
    GROUP BY delivery_start
), updates AS (
    SELECT delivery_start, zone, window_start, sum(sum(aqi)) OVER w AS total, sum(count(*)) OVER w::BIGINT AS readings
    FROM delivered JOIN clocks USING (delivery_start)
    WHERE (window_start + INTERVAL 30 MINUTE <= clock) IS NOT TRUE
    GROUP BY delivery_start, zone, window_start
    WINDOW w AS (PARTITION BY zone, window_start ORDER BY delivery_start)
)
SELECT delivery_start, zone, line_no AS profile_line, window_start, total / readings AS rolling_avg_aqi, readings
FROM updates JOIN zone_profile USING (zone)
WHERE total / readings > 150
