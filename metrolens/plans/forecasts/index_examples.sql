-- The records whose index is estimated.
SELECT seq, 'test' AS role, aqi
FROM air_readings
WHERE event_time::DATE = (SELECT max(event_time)::DATE FROM air_readings)
UNION ALL
SELECT seq, 'imputed', NULL FROM checked_records WHERE len(errors) = 1 AND errors[1][1] = 'NULL_AQI'
