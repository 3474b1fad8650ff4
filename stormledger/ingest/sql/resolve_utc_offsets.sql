WITH labels AS (
    SELECT
        row_id,
        upper(regexp_replace(cz_timezone, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS label,
        regexp_full_match(label, '[A-Z]+[+-][0-9]{1,2}') AS has_hours,
        CASE
            WHEN label IN ('AST', 'EDT') THEN 4
            WHEN label IN ('EST', 'CDT') THEN 5
            WHEN label IN ('CST', 'MDT') THEN 6
            WHEN label IN ('MST', 'PDT') THEN 7
            WHEN label = 'PST' THEN 8
            WHEN label = 'AKST' THEN 9
            WHEN label = 'HST' THEN 10
        END AS hours_west
    FROM storm_details
)
SELECT
    row_id,
    CASE
        WHEN has_hours THEN regexp_extract(label, '[+-]') || lpad(regexp_extract(label, '[0-9]+'), 2, '0') || ':00'
        ELSE printf('-%02d:00', coalesce(hours_west, 6))
    END AS utc_offset,
    CASE WHEN has_hours THEN 'explicit' WHEN hours_west IS NOT NULL THEN 'abbreviation' ELSE 'default' END AS basis
FROM labels
