WITH retention(topic, days) AS (
    VALUES ('bus_gps_enriched', 1), ('incidents', 30), ('health_advisories', 90), ('ward_energy_summary', 365)
), outputs(topic, record_time) AS (
    SELECT 'bus_gps_enriched', arrived_at FROM valid_bus_records
    UNION ALL SELECT 'incidents', event_time FROM incident_union
    UNION ALL SELECT 'health_advisories', window_end FROM advisory_history
    UNION ALL SELECT 'ward_energy_summary', window_end FROM ward_energy_summary
), runs AS (
    SELECT topic, days_ahead, to_days(days_ahead - days) + (
        SELECT max(arrived_at) FROM topic_documents WHERE topic NOT IN ('route_changes', 'dead_letters')
    ) AS cutoff
    FROM (SELECT *, unnest([0, 29, 89, 364]) AS days_ahead FROM retention)
), held AS (
    SELECT topic, days_ahead, count(record_time) AS records, count(*) FILTER (record_time >= cutoff) AS kept_records,
           min(record_time) FILTER (record_time >= cutoff) AS oldest_kept_at
    FROM runs LEFT JOIN outputs USING (topic)
    GROUP BY topic, days_ahead
)
SELECT topic, days_ahead, kept_records,
       lag(kept_records, 1, records) OVER (PARTITION BY topic ORDER BY days_ahead) - kept_records AS expired_records,
       oldest_kept_at
FROM held
