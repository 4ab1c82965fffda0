SELECT topic AS feed, regexp_replace("timestamp", '[0-9]', '9', 'g') AS form, count(*) AS records,
       count(DISTINCT device) AS devices, min(seq) AS first_seq
FROM device_records
WHERE event_time IS NULL
GROUP BY ALL
