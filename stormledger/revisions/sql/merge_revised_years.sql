-- uses: event_versions, latest_revision_files
SELECT
    file_year,
    event_id,
    min(valid_from) OVER (PARTITION BY file_year, event_id, stay) AS inserted_in,
    valid_from AS changed_in,
    event_type, state, cz_name, begin_date_time, tor_f_scale, damage_property
FROM event_versions
JOIN latest_revision_files USING (file_year)
QUALIFY last_held_in = revision
