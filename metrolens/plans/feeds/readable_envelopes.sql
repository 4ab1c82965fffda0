SELECT seq, arrived_at, coalesce(error_type, 'UNKNOWN') AS error_type, original_topic,
       CASE WHEN json_type(doc, '$.event') = 'OBJECT' THEN json_extract(doc, '$.event') END AS event
FROM decoded_records
WHERE topic = 'dead_letters' AND doc IS NOT NULL
