WITH counted AS (
    SELECT * FROM air_readings
    WHERE sensor_id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY sensor_id, event_time)
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY event_time)
              - row_number() OVER (PARTITION BY sensor_id, pm25, pm10, no2, aqi ORDER BY event_time) AS run
    FROM counted
)
SELECT sensor_id, min(event_time) AS stuck_from, max(event_time) AS stuck_until, count(*) AS readings, aqi
FROM runs
GROUP BY sensor_id, pm25, pm10, no2, aqi, run
HAVING count(*) >= 5
