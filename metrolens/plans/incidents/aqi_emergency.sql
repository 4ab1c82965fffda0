WITH high AS (
    SELECT seq, sensor_id, zone, date_trunc('millisecond', event_time) AS event_time, aqi
    FROM air_readings
    WHERE aqi > 300 AND sensor_id IS NOT NULL
)
SELECT * FROM high r
WHERE NOT EXISTS (SELECT 1 FROM high e WHERE e.sensor_id = r.sensor_id AND e.seq < r.seq
    AND e.event_time >= r.event_time)
