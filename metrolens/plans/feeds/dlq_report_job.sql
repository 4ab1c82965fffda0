WITH counts AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, arrived_at) AS window_start, error_type, count(*) AS n, min(seq) AS first_seq
    FROM readable_envelopes
    GROUP BY ALL
), shares AS (
    SELECT *, sum(n) OVER (PARTITION BY window_start) AS total, 10000 * n // total AS whole, 10000 * n % total AS rest
    FROM counts
)
SELECT window_start, 300 AS duration_seconds,
       row_number() OVER (PARTITION BY window_start ORDER BY n DESC, first_seq)::INT AS row_no, error_type,
       n AS envelopes,
       (whole + CASE WHEN 2 * rest > total THEN 1 WHEN 2 * rest = total THEN whole % 2 ELSE 0 END) / 100 AS percentage
FROM shares
UNION ALL
SELECT window_start, 300, (count(*) + 1)::INT, 'TOTAL', sum(n)::BIGINT, 100 FROM counts GROUP BY window_start
