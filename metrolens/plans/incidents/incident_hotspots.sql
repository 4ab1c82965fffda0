SELECT incident_type, date,
       row_number() OVER (PARTITION BY incident_type, date ORDER BY count(*) DESC, entity_id)::INT AS hotspot_rank,
       entity_id, count(*) AS incidents, count(*) / sum(count(*)) OVER (PARTITION BY incident_type, date) AS share,
       min(event_time) AS first_at, max(event_time) AS last_at
FROM (SELECT *, event_time::DATE AS date FROM incident_union)
GROUP BY incident_type, date, entity_id
QUALIFY hotspot_rank <= 10
