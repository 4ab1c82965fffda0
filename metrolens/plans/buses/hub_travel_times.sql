WITH RECURSIVE links AS (
    SELECT previous.cell AS here, [cell_y, cell_x] AS there, quantile_disc(ms - previous.ms, 0.5) AS duration
    FROM bus_moves
    WHERE previous.cell != [cell_y, cell_x] AND distance_metres <= 1000 AND ms - previous.ms BETWEEN 1 AND 90000
    GROUP BY ALL
), hubs AS (
    SELECT [cell_y, cell_x] AS cell
    FROM bus_pings
    GROUP BY cell_y, cell_x
    QUALIFY row_number() OVER (PARTITION BY floor(cell_y / 64), floor(cell_x / 64)
        ORDER BY count(*) DESC, cell_y, cell_x) = 1
), best(cell, travel_ms) USING KEY (cell) AS (
    SELECT cell, 0::BIGINT FROM hubs
    UNION ALL
    SELECT there, min(b.travel_ms + duration)
    FROM best b JOIN links ON here = b.cell LEFT JOIN recurring.best known ON known.cell = there
    WHERE b.travel_ms + duration < coalesce(known.travel_ms, 900001)
    GROUP BY there
)
SELECT cell[1] AS cell_y, cell[2] AS cell_x, travel_ms FROM best
