WITH retention(topic, days) AS (
    VALUES ('bus_gps', 1), ('traffic_signals', 7), ('air_quality', 90), ('dead_letters', 90), ('smart_meters', 365)
), judged AS (
    SELECT *, arrived_at < max(arrived_at) OVER () - to_days(days) AS expired
    FROM topic_documents JOIN retention USING (topic)
)
SELECT topic, arrived_at::DATE AS arrival_date, count(*) FILTER (NOT expired) AS kept_records,
       count(*) FILTER (expired) AS expired_records, min(seq) FILTER (NOT expired) AS first_kept_seq
FROM judged
GROUP BY ALL
