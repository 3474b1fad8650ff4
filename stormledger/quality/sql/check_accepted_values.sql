SELECT *, count(*) AS row_count
FROM (
    SELECT 'stored_events' AS table_name, 'record_status' AS column_name, record_status AS bad_value
    FROM stored_events WHERE record_status NOT IN ('confirmed', 'preliminary')
    UNION ALL
    SELECT 'stored_events', 'source_system', source_system
    FROM stored_events WHERE source_system NOT IN ('ncei_storm_events', 'iem_lsr')
    UNION ALL
    SELECT 'intensity_ratings', 'scale_system', scale_system
    FROM intensity_ratings WHERE scale_system NOT IN ('F', 'EF', 'Unknown')
)
GROUP BY ALL
