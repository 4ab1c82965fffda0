-- One row per error, and one with error_no 0 for each valid record.
SELECT topic, seq, error_no::INT AS error_no, record_key, payload,
       errors[error_no][1] AS error_type, errors[error_no][2] AS error_reason
FROM (SELECT *, unnest(range(least(len(errors), 1), len(errors) + 1)) AS error_no FROM checked_records)
