SELECT unnest(['high', 'standard']) AS priority, topic_partition, count(*) AS records,
       count(*) FILTER (doc IS NULL) AS malformed, max(seq) AS last_seq
FROM topic_documents
WHERE topic = 'traffic_signals'
GROUP BY topic_partition
