-- uses: classified_events
WITH RECURSIVE cells AS (
    SELECT
        floor(4 * begin_latitude)::INT AS cell_row,
        floor(4 * begin_longitude)::INT AS cell_col,
        count(*) AS tornadoes
    FROM classified_events
    WHERE confirmed AND has_begin
    GROUP BY ALL
),
dense AS (
    SELECT * FROM cells QUALIFY 2 * tornadoes * count(*) OVER () >= 3 * sum(tornadoes) OVER ()
),
reached AS (
    SELECT *, [cell_row, cell_col] AS origin FROM dense
    UNION
    SELECT dense.*, origin
    FROM reached
    JOIN dense
        ON dense.cell_row BETWEEN reached.cell_row - 1 AND reached.cell_row + 1
        AND dense.cell_col BETWEEN reached.cell_col - 1 AND reached.cell_col + 1
)
SELECT
    cell_row, cell_col, tornadoes,
    region[1] AS region_row,
    region[2] AS region_col,
    count(*) OVER (PARTITION BY region) AS region_cells,
    (sum(tornadoes) OVER (PARTITION BY region))::BIGINT AS region_tornadoes
FROM (SELECT cell_row, cell_col, tornadoes, min(origin) AS region FROM reached GROUP BY ALL)
