WITH signals AS (
    SELECT seq, topic_partition, arrived_at FROM topic_documents WHERE topic = 'traffic_signals'
), days AS (
    SELECT day, max(max(seq)) OVER (ORDER BY day) AS delivered
    FROM (SELECT arrived_at::DATE AS day, seq FROM signals)
    GROUP BY day
), readers AS (
    SELECT *, 'signals-high' AS consumer_group, delivered AS consumed FROM days
    UNION ALL
    SELECT *, 'signals-standard', lag(delivered) OVER (ORDER BY day) FROM days
)
SELECT (day + 1)::TIMESTAMP AS sampled_at, consumer_group, 'traffic_signals' AS topic, topic_partition,
       count(*) FILTER (seq <= consumed) AS committed_offset, count(*) AS end_offset,
       count(*) FILTER ((seq <= consumed) IS NOT TRUE) AS lag, max(seq) FILTER (seq <= consumed) AS last_seq,
       min(arrived_at) FILTER ((seq <= consumed) IS NOT TRUE) AS oldest_unread_at
FROM readers JOIN signals ON seq <= delivered
GROUP BY day, consumer_group, topic_partition
