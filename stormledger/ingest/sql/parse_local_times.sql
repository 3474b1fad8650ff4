-- uses: resolve_utc_offsets
WITH spelled AS (
    SELECT row_id, upper(trim(regexp_replace(begin_date_time, '[\s\v\x85\pZ]+', ' ', 'g'))) AS spelling
    FROM storm_details
),
clocks AS (
    SELECT
        row_id,
        CASE
            WHEN regexp_full_match(spelling, '\d\d?-[A-Z]{3}-\d\d \d\d?:\d\d?:\d\d?( UTC| GMT)?')
                THEN try_strptime(regexp_replace(spelling, ' (UTC|GMT)$', ''), '%d-%b-%y %H:%M:%S')
            WHEN regexp_full_match(spelling, '\d\d?/\d\d?/\d{4} \d\d?:\d\d?:\d\d?')
                THEN try_strptime(spelling, '%m/%d/%Y %H:%M:%S')
        END AS written,
        IF(year(written) > 2027, written - INTERVAL 100 YEAR, written) AS moved,
        IF(day(moved) = day(written), moved, NULL) AS clock
    FROM spelled
)
SELECT
    row_id,
    strftime(clock, '%Y-%m-%dT%H:%M:%S') || utc_offset AS occurred_at,
    clock - to_hours(utc_offset[1:3]::INT) AS occurred_at_utc
FROM clocks
JOIN resolve_utc_offsets USING (row_id)
