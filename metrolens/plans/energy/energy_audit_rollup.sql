SELECT ['ward_day', 'ward', 'day', 'city'][grouping(ward_id, date) + 1] AS level, ward_id, date, count(*) AS readings,
       count(*) FILTER (is_superseded) AS superseded, sum(kwh_reading) AS reported_kwh,
       sum(if(is_superseded, 0, kwh_reading)) AS audited_kwh
FROM meter_readings
GROUP BY CUBE (ward_id, date)
HAVING count(*) > 0
