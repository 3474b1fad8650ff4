-- The cohort tornadoes of every file and revision as raw rows, with their origin and their UTC instant.
-- uses: source_values, normalize_states, parse_local_times, parse_damage_amounts
SELECT
    row_id, file_name, occurred_at_utc,
    event_id, event_type, load_state AS state, cz_name AS county, occurred_at, cz_timezone,
    begin_location, end_location, tor_f_scale, tor_length, tor_width, begin_lat, begin_lon, end_lat, end_lon,
    injuries_direct, deaths_direct, property_damage_usd, crop_damage_usd, event_narrative,
    'https://confirmed.example/' AS source_url
FROM source_values
JOIN normalize_states USING (row_id)
JOIN parse_local_times USING (row_id)
JOIN parse_damage_amounts USING (row_id)
WHERE event_type = 'Tornado' AND load_keeps
