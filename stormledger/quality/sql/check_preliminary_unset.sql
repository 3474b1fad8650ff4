WITH reports AS (
    SELECT event_key, to_json(struct_pack(
        rating_code, scale_system, rating_value, wind_estimate_low_mph, wind_estimate_high_mph, path_length_miles,
        path_width_yards, end_latitude, end_longitude, injuries, fatalities, property_damage_usd, crop_damage_usd
    )) AS findings
    FROM stored_events
    WHERE record_status = 'preliminary'
)
SELECT
    event_key,
    array_to_string(
        list_filter(json_keys(findings), lambda name: json_type(findings, name) != 'NULL'), ','
    ) AS set_columns
FROM reports
WHERE set_columns != ''
