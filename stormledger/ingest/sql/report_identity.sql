SELECT
    arrival_seq,
    'iem_lsr_' || sha1(array_to_string(list_transform(
        [valid, wfo, typetext, city, county, state, lat, lon, remark],
        lambda field: regexp_replace(coalesce(field, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
    ), '|'))[1:16] AS report_id
FROM storm_reports
