SELECT consumer_group, count(*) AS samples, avg(total_lag) AS mean_lag, max(total_lag) AS peak_lag,
       first(sampled_at ORDER BY total_lag DESC, sampled_at) AS peak_at, arg_max(total_lag, sampled_at) AS final_lag
FROM consumer_lag_job
GROUP BY consumer_group
