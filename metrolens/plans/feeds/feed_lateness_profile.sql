WITH arrivals AS (
    SELECT topic AS feed, topic_partition,
           epoch_ms(date_trunc('millisecond', event_time)) AS ms,
           max(ms) OVER (PARTITION BY topic, topic_partition ORDER BY seq) - ms AS disorder
    FROM decoded_records
    WHERE event_time IS NOT NULL AND topic NOT IN ('route_changes', 'dead_letters')
)
SELECT feed, topic_partition, count(*) AS records, count(*) FILTER (disorder > 0) AS out_of_order,
       count(*) FILTER (disorder > 30000) AS over_30_sec, count(*) FILTER (disorder > 1200000) AS over_20_min,
       count(*) FILTER (disorder > 2700000) AS over_45_min,
       list(disorder ORDER BY disorder)[(99 * count(*) + 99) // 100] AS p99_disorder_ms,
       max(disorder) AS max_disorder_ms
FROM arrivals
GROUP BY ALL
