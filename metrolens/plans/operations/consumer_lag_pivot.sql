SELECT sampled_at, row_number() OVER (ORDER BY sampled_at) AS sample_no,
       max(total_lag) FILTER (consumer_group = 'signals-high') AS high_lag,
       max(total_lag) FILTER (consumer_group = 'signals-standard') AS standard_lag
FROM consumer_lag_job
WHERE consumer_group IN ('signals-high', 'signals-standard')
GROUP BY sampled_at
