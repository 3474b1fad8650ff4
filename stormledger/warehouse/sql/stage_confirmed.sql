-- uses: loaded_rows, coerce_measures, state_flags
SELECT
    event_id,
    occurred_at[1:19]::TIMESTAMP AS occurred_at,
    occurred_at_utc,
    occurred_at[20:] AS occurred_at_utc_offset,
    state, county, begin_location, end_location,
    upper(tor_f_scale) AS rating_code,
    coerce_measures.* EXCLUDE (row_id),
    property_damage_usd, crop_damage_usd, event_narrative AS narrative, source_url,
    state_flags.* EXCLUDE (state)
FROM loaded_rows
JOIN coerce_measures USING (row_id)
JOIN state_flags USING (state)
