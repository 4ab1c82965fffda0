-- The numbers that the device sketches estimate.
SELECT feed, CASE WHEN hour IS NOT NULL THEN 'hour' WHEN day IS NOT NULL THEN 'day' ELSE 'all' END AS grain,
       coalesce(hour, day) AS period_start, count(*) AS records, count(DISTINCT device) AS devices
FROM (
    SELECT topic AS feed, date_trunc('hour', event_time) AS hour, event_time::DATE::TIMESTAMP AS day, device
    FROM device_records
    WHERE event_time IS NOT NULL AND device IS NOT NULL
)
GROUP BY GROUPING SETS ((feed, hour), (feed, day), (feed))
