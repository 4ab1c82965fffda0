SELECT topic AS feed, seq, error_no, r.record_key,
       printf('{"error_reason":"%s","error_type":"%s","event":%s,"failed_at":"%s",', error_reason, error_type,
              coalesce(doc, to_json(r.payload)::VARCHAR, 'null'),
              replace(strftime(arrived_at, '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000', ''))
       || printf('"original_key":%s,"original_topic":"%s"}', coalesce(to_json(r.record_key)::VARCHAR, 'null'), topic)
       AS payload
FROM routed_records r JOIN topic_documents USING (topic, seq)
WHERE error_no > 0
