-- uses: event_versions
SELECT
    file_year,
    event_id,
    (row_number() OVER (PARTITION BY file_year, event_id ORDER BY valid_from))::INT AS version,
    valid_from,
    (
        SELECT min(revision) FROM listed_revisions
        WHERE listed_revisions.file_year = event_versions.file_year AND revision > last_held_in
    ) AS valid_to,
    event_type, state, tor_f_scale, injuries_direct, damage_property
FROM event_versions
