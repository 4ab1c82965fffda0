-- The profiles that are clustered.
WITH means AS (
    SELECT meter_id, hour(event_time) AS hour, avg(kwh_reading) AS kwh, sum(avg(kwh_reading)) OVER w AS whole_day
    FROM meter_readings
    WHERE meter_id IS NOT NULL
    GROUP BY meter_id, hour
    WINDOW w AS (PARTITION BY meter_id)
)
SELECT meter_id, list(kwh / whole_day ORDER BY hour) AS profile
FROM means
WHERE whole_day > 0
GROUP BY meter_id
HAVING count(*) = 24
