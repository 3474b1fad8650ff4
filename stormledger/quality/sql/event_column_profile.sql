WITH grouped AS (
    SELECT record_status AS status, (year(occurred_at) // 10 * 10)::INT AS decade, * FROM stored_events
), cells AS (
    SELECT *, IF(is_number, try_cast(text AS DOUBLE), NULL) AS number
    FROM (
        SELECT
            *,
            column_name SIMILAR TO '.*_(value|mph|miles|yards|latitude|longitude|usd)|injuries|fatalities' AS is_number
        FROM (SELECT status, decade, COLUMNS(* EXCLUDE (status, decade))::VARCHAR FROM grouped)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (status, decade))))
    )
)
SELECT
    status AS record_status,
    decade,
    column_name,
    count(*) AS row_count,
    count(*) - count(text) AS null_count,
    IF(is_number, count(DISTINCT number), count(DISTINCT text)) AS distinct_count,
    IF(is_number, count(*) FILTER (WHERE number = 0), NULL) AS zero_count,
    min(number) FILTER (WHERE isfinite(number)) AS min_value,
    max(number) FILTER (WHERE isfinite(number)) AS max_value
FROM cells
GROUP BY status, decade, column_name, is_number
