WITH hours AS (
    SELECT meter_id, date_trunc('hour', event_time) AS hour_start, sum(kwh_reading) AS kwh
    FROM final_meter_readings
    GROUP BY ALL
), gaps AS (
    SELECT a.*, b.kwh AS next_kwh, date_diff('hour', a.hour_start, b.hour_start) AS apart,
           unnest(range(1, least(apart, 25))) AS step
    FROM hours a ASOF JOIN hours b ON a.meter_id = b.meter_id AND a.hour_start < b.hour_start
)
SELECT *, false AS estimated FROM hours
UNION ALL
SELECT meter_id, hour_start + to_hours(step), kwh + (next_kwh - kwh) * step / apart, true FROM gaps WHERE apart <= 25
