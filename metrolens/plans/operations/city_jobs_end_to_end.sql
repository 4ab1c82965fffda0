SELECT 'air_quality' AS output_name, count(*) AS records FROM air_readings
UNION ALL SELECT 'bus_gps', count(*) FROM valid_bus_records
UNION ALL SELECT 'dlq', count(*) FROM routed_records WHERE error_no > 0
UNION ALL SELECT 'bus_gps_enriched', count(*) FROM route_enrichment
UNION ALL SELECT 'ward_energy_summary', count(*) FROM ward_energy_summary
UNION ALL SELECT 'health_advisories', count(*) FROM advisory_history
UNION ALL SELECT 'incidents', count(*) FROM incident_union
