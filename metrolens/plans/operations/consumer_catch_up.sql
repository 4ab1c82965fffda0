WITH recent AS (
    SELECT * FROM partition_lags
    WHERE lag IS NOT NULL
    QUALIFY sampled_at >= max(sampled_at) OVER (PARTITION BY consumer_group, topic, topic_partition) - INTERVAL 2 MINUTE
), partitions AS (
    SELECT consumer_group, arg_max(lag, sampled_at) AS lag,
           nullif(date_diff('second', min(sampled_at), max(sampled_at)), 0) AS seconds,
           (arg_max(end_offset, sampled_at) - arg_min(end_offset, sampled_at)) / seconds AS writing,
           (arg_max(committed_offset, sampled_at) - arg_min(committed_offset, sampled_at)) / seconds AS reading
    FROM recent
    GROUP BY consumer_group, topic, topic_partition
)
SELECT consumer_group, sum(lag)::BIGINT AS lag, sum(writing) AS written_per_second, sum(reading) AS read_per_second,
       if(sum(lag) = 0, 0, sum(lag) / nullif(greatest(round(sum(reading) - sum(writing), 6), 0), 0)) AS catch_up_seconds
FROM partitions
GROUP BY consumer_group
