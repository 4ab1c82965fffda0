-- The hours whose load is forecast, with the mean load of the 28 days before.
WITH loads AS (
    SELECT ward_id, date_trunc('hour', event_time) AS hour_start, sum(kwh_reading) AS actual_kwh,
           max(max(date)) OVER () - max(date) AS days_back
    FROM meter_readings
    GROUP BY ward_id, hour_start
), history AS (
    SELECT ward_id, avg(actual_kwh) AS baseline_kwh
    FROM loads
    WHERE days_back BETWEEN 1 AND 28
    GROUP BY ward_id
    HAVING count(*) >= 24
)
SELECT ward_id, hour_start, actual_kwh, baseline_kwh FROM loads JOIN history USING (ward_id) WHERE days_back = 0
