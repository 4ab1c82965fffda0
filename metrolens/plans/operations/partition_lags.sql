SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(sampled_at)) AS sampled_at),
       CASE WHEN end_offset >= committed_offset THEN end_offset - committed_offset END AS lag
FROM consumer_offsets
