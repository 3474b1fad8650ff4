-- The empty first branch gives the order of the event table's columns.
-- uses: stage_confirmed, stage_preliminary, confirmed_cutoff
WITH feeds AS (
    SELECT
        staged.* EXCLUDE (rating_code),
        ratings.*,
        'confirmed' AS record_status,
        'ncei_storm_events' AS source_system
    FROM stage_confirmed AS staged
    LEFT JOIN intensity_ratings AS ratings
        ON ratings.rating_code
            = coalesce(nullif(regexp_extract(staged.rating_code, '^ *(E?F[0-5]) *$', 1), ''), 'Unknown')
    UNION ALL BY NAME
    SELECT
        * EXCLUDE (fetched_at),
        'Preliminary report' AS intensity_class,
        'Preliminary Local Storm Reports do not include a damage-based F or EF wind estimate.' AS wind_estimate_note,
        'preliminary' AS record_status,
        'iem_lsr' AS source_system
    FROM stage_preliminary
    WHERE occurred_at_utc > (SELECT cutoff FROM confirmed_cutoff)
)
SELECT * FROM stored_events WHERE false
UNION ALL BY NAME
SELECT *, source_system || ':' || event_id AS event_key, false AS is_surveyed_track FROM feeds
