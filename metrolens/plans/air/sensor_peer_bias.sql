WITH levels AS (
    SELECT zone, sensor_id, avg(aqi) AS level, median(avg(aqi)) OVER w AS zone_level, count(*) OVER w AS sensors
    FROM air_readings
    WHERE zone IS NOT NULL AND sensor_id IS NOT NULL
    GROUP BY zone, hour_start, sensor_id
    WINDOW w AS (PARTITION BY zone, hour_start)
)
SELECT zone, sensor_id, count(*) AS hours_compared, avg(level / zone_level) AS mean_ratio
FROM levels
WHERE sensors >= 3 AND zone_level > 0
GROUP BY ALL
