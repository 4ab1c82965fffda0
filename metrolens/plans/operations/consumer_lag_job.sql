SELECT sampled_at, consumer_group, coalesce(sum(lag), 0)::BIGINT AS total_lag FROM partition_lags GROUP BY ALL
