-- The hours whose mean index is forecast.
WITH hours AS (SELECT zone, hour_start, avg(aqi) AS aqi FROM air_readings GROUP BY ALL)
SELECT h.zone, h.hour_start, h.aqi AS actual_aqi, p.aqi AS previous_aqi
FROM hours h JOIN hours p ON p.zone = h.zone AND p.hour_start = h.hour_start - INTERVAL 1 HOUR
WHERE h.hour_start::DATE = (SELECT max(event_time)::DATE FROM air_readings)
