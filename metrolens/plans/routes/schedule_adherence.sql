WITH arrivals AS (
    SELECT route_id, run_end::DATE AS date, run_end::DATE + try_cast(scheduled_arrival_time AS TIME) AS scheduled_at,
           bus_id, run_end AS actual_at
    FROM bus_run_sessions JOIN route_table_latest USING (route_id)
    WHERE regexp_full_match(scheduled_arrival_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
)
SELECT route_id, date, scheduled_at, count(*) OVER (PARTITION BY route_id, date) AS runs, bus_id, actual_at,
       date_diff('second', scheduled_at, date_trunc('second', actual_at)) AS delay_seconds
FROM arrivals
QUALIFY row_number() OVER (
    PARTITION BY route_id, date ORDER BY abs(epoch_us(actual_at) - epoch_us(scheduled_at)), actual_at, bus_id) = 1
