SELECT topic AS feed, date_trunc('hour', arrived_at) AS hour_start, count(*) AS input_records,
       count(*) FILTER (len(errors) = 0) AS valid_records, count(*) FILTER (len(errors) > 0) AS rejected_records,
       sum(len(errors))::BIGINT AS envelopes
FROM checked_records
GROUP BY ALL
