WITH distinct_states AS (
    SELECT *, [route_name, terminal, scheduled_arrival_time] AS state
    FROM route_states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY route_id ORDER BY change_seq NULLS FIRST)
)
SELECT route_id, row_number() OVER w AS version, route_name, terminal, scheduled_arrival_time, changed_at AS valid_from,
       lead(changed_at) OVER w AS valid_to, lead(route_id) OVER w IS NULL AS is_current
FROM distinct_states
WINDOW w AS (PARTITION BY route_id ORDER BY change_seq NULLS FIRST)
