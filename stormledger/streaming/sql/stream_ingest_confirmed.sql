-- uses: loadable_rows
SELECT row_id, file_name, event_id, state, county, occurred_at, tor_f_scale, property_damage_usd, crop_damage_usd
FROM loadable_rows
