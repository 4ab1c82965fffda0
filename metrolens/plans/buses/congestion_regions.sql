WITH RECURSIVE cells AS (
    SELECT cell_y, cell_x, count(*) AS moving_pings, count(*) FILTER (speed_kmh < 15) AS slow_pings
    FROM bus_pings
    WHERE speed_kmh > 0
    GROUP BY ALL
    HAVING moving_pings >= 5 AND 2 * slow_pings > moving_pings
), joined(cell_y, cell_x, y, x) AS (
    SELECT cell_y, cell_x, cell_y, cell_x FROM cells
    UNION
    SELECT j.cell_y, j.cell_x, c.cell_y, c.cell_x
    FROM joined j JOIN cells c ON c.cell_y BETWEEN y - 1 AND y + 1 AND c.cell_x BETWEEN x - 1 AND x + 1
)
SELECT cell_y, cell_x, moving_pings, slow_pings, min([y, x])[1] AS region_y, min([y, x])[2] AS region_x,
       count(*) AS region_cells
FROM cells JOIN joined USING (cell_y, cell_x)
GROUP BY ALL
