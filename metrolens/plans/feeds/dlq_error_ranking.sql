SELECT error_type, row_number() OVER (ORDER BY count(*) DESC, min(seq))::INT AS error_rank, count(*) AS envelopes,
       min(seq) AS first_seq, max(arrived_at) AS last_arrived_at
FROM readable_envelopes
GROUP BY error_type
