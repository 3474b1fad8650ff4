-- uses: cohort_states
SELECT *
FROM (
    SELECT event_key, concat_ws(
        ',',
        IF(state NOT IN (SELECT code FROM cohort_states), 'state', NULL),
        IF(regexp_full_match(occurred_at_utc_offset, '[+-]\d\d:\d\d'), NULL, 'offset'),
        IF(greatest(abs(begin_latitude), abs(end_latitude)) > 90, 'latitude', NULL),
        IF(greatest(abs(begin_longitude), abs(end_longitude)) > 180, 'longitude', NULL),
        CASE WHEN 1 IN (list_count([begin_latitude, begin_longitude]), list_count([end_latitude, end_longitude]))
            THEN 'half_point'
        END,
        CASE WHEN source_system != MAP {'confirmed': 'ncei_storm_events', 'preliminary': 'iem_lsr'}[record_status]
            THEN 'provenance'
        END,
        IF(is_surveyed_track, 'surveyed_track', NULL)
    ) AS rules
    FROM stored_events
)
WHERE rules != ''
