SELECT * EXCLUDE (changed_at)
FROM route_states
QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY change_seq DESC NULLS LAST) = 1
