WITH payloads AS (
    SELECT topic, seq, doc, count(*) OVER (PARTITION BY topic) AS total
    FROM topic_documents
    WHERE doc IS NOT NULL AND topic NOT IN ('route_changes', 'dead_letters')
), members AS (
    SELECT *, unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS kind FROM payloads
)
SELECT topic AS feed, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS records, min(seq) AS first_seq, count(*) / max(total) AS share
FROM members
GROUP BY ALL
