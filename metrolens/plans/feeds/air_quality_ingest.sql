SELECT * EXCLUDE (topic) FROM routed_records WHERE topic = 'air_quality'
