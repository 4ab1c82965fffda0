-- Every record of every topic. doc is its payload if that is one strict JSON object without repeated keys.
WITH records AS (
    SELECT 'bus_gps' AS topic, * FROM bus_gps
    UNION ALL SELECT 'air_quality', * FROM air_quality
    UNION ALL SELECT 'smart_meters', * FROM smart_meters
    UNION ALL SELECT 'traffic_signals', * FROM traffic_signals
    UNION ALL SELECT 'route_changes', * FROM route_changes
    UNION ALL SELECT 'dead_letters', * FROM dead_letters
), outlined AS (
    SELECT *, regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g') AS outline FROM records
), lenient AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(outline, '^\s*\{')
                    AND NOT regexp_matches(outline, '(?i)nan|inf|,\s*[}\]]') THEN payload END AS doc
    FROM outlined
)
SELECT topic, seq, topic_partition, record_key, payload, make_timestamp(epoch_us(arrived_at)) AS arrived_at,
       CASE WHEN list_bool_and(list_transform(list_append(json_extract(doc, '$..*'), doc::JSON),
                                              lambda part: len(json_keys(part)) = list_unique(json_keys(part))))
            THEN doc END AS doc
FROM lenient
