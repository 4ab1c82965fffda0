WITH arrivals AS (
    SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM meter_readings
), judged AS (
    SELECT *, window_start + to_minutes(15 + allowance_minutes) <= clock AS lost
    FROM (SELECT *, unnest([5, 45, 360, 1440]) AS allowance_minutes FROM arrivals)
)
SELECT ward_id, count(*) AS readings, sum(kwh_reading) AS total_kwh, allowance_minutes,
       count(*) FILTER (lost) AS lost_readings, sum(if(lost, kwh_reading, 0)) AS lost_kwh
FROM judged
GROUP BY ALL
