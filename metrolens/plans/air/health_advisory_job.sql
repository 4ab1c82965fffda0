SELECT * FROM advisory_history
