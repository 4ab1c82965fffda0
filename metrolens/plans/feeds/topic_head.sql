SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY seq)::INT AS record_no, seq, topic_partition, record_key,
       payload
FROM topic_documents
QUALIFY record_no <= 10
