WITH numbers AS (
    SELECT
        row_id,
        list_transform(
            list_transform(
                [tor_length, tor_width, begin_lat, begin_lon, end_lat, end_lon, injuries_direct, deaths_direct],
                lambda text: try_cast(regexp_extract(
                    text, '^[\s\v\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v\x85\pZ]*$', 1
                ) AS DOUBLE)
            ),
            lambda number: IF(isfinite(number), number, NULL)
        ) AS n
    FROM storm_details
)
SELECT
    row_id,
    n[1] AS path_length_miles,
    try_cast(round(n[2]) AS INT) AS path_width_yards,
    n[3] AS begin_latitude,
    n[4] AS begin_longitude,
    n[5] AS end_latitude,
    n[6] AS end_longitude,
    coalesce(try_cast(round(n[7]) AS INT), 0) AS injuries,
    coalesce(try_cast(round(n[8]) AS INT), 0) AS fatalities
FROM numbers
