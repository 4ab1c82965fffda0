-- The counts that the search for heavy keys estimates.
SELECT topic AS feed, topic_partition, record_key, count(*) AS records,
       sum(count(*)) OVER (PARTITION BY topic, topic_partition)::BIGINT AS partition_records
FROM topic_documents
WHERE record_key != '' AND topic NOT IN ('route_changes', 'dead_letters')
GROUP BY topic, topic_partition, record_key
