SELECT * EXCLUDE (scope) FROM bunching_by_scope WHERE scope = 'all'
