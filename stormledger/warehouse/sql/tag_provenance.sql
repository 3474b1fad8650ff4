-- uses: ingest_confirmed, ingest_preliminary
SELECT event_id, source_system || ':' || event_id AS event_key, record_status, source_system, false AS is_surveyed_track
FROM (
    SELECT event_id, 'confirmed' AS record_status, 'ncei_storm_events' AS source_system FROM ingest_confirmed
    UNION ALL
    SELECT report_id, 'preliminary', 'iem_lsr' FROM ingest_preliminary
)
