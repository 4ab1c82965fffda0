SELECT l.*, make_timestamp(epoch_us(arrived_at)) AS arrived_at, event_time::DATE AS date,
       time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start,
       meter_id IS NOT NULL AND seq < max(seq) OVER (PARTITION BY meter_id, event_time) AS is_superseded
FROM meter_feed_landing l JOIN smart_meters USING (seq)
WHERE status = 'complete'
