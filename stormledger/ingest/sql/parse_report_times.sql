WITH spelled AS (
    SELECT
        arrival_seq,
        regexp_replace(valid, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS spelling,
        regexp_extract(
            spelling,
            '^(\d{4}-\d\d-\d\d|\d{8})'
                || '(?:[T ](\d\d|\d\d:?\d\d|(?:\d\d:\d\d:\d\d|\d{6})(?:[.,]\d+)?)(?:Z|([+-])(\d\d(?::?\d\d)?))?)?$',
            ['day', 'clock', 'sign', 'zone']
        ) AS iso,
        rpad(replace(iso['zone'], ':', ''), 4, '0') AS zone_digits,
        (zone_digits[1:2]::INT * 60 + zone_digits[3:4]::INT) * IF(iso['sign'] = '-', -1, 1) AS zone_minutes
    FROM storm_reports
)
SELECT
    arrival_seq,
    CASE
        WHEN regexp_full_match(spelling, '\d{12}') THEN try_strptime(spelling, '%Y%m%d%H%M')
        WHEN regexp_full_match(spelling, '\d{4}/\d\d?/\d\d? \d\d?:\d\d?(:\d\d?)?|\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?')
            THEN try_strptime(spelling, ['%Y/%m/%d %H:%M', '%Y/%m/%d %H:%M:%S', '%Y-%m-%d %H:%M:%S'])
        WHEN iso.day != '' AND abs(zone_minutes) < 24 * 60
            THEN try_strptime(
                replace(iso.day, '-', '') || ' ' || rpad(regexp_replace(iso.clock, '\D', '', 'g'), 12, '0'),
                '%Y%m%d %H%M%S%f'
            ) - to_minutes(zone_minutes)
    END AS valid_at
FROM spelled
