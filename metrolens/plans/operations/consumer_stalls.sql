WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY consumer_group, topic, topic_partition ORDER BY sampled_at)
              - row_number() OVER (PARTITION BY consumer_group, topic, topic_partition, committed_offset, lag > 0
                                   ORDER BY sampled_at) AS run
    FROM partition_lags
)
SELECT consumer_group, topic, topic_partition, min(sampled_at) AS stalled_from, max(sampled_at) AS stalled_until,
       count(*) AS samples, committed_offset, max(lag) AS peak_lag
FROM runs
WHERE lag > 0
GROUP BY consumer_group, topic, topic_partition, committed_offset, run
HAVING count(*) >= 3
