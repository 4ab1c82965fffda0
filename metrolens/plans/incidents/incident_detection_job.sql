SELECT * FROM incident_union
