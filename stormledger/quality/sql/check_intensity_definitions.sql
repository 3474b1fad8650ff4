SELECT
    table_name, rating_code, scale_system, rating_value, intensity_class, wind_estimate_low_mph, wind_estimate_high_mph,
    concat_ws(
        ',',
        IF(scale_system IN ('F', 'EF') AND (rating_value < 0 OR rating_value > 5), 'value_off_scale', NULL),
        IF(scale_system = 'Unknown' AND rating_value IS NOT NULL, 'unrated_with_value', NULL),
        IF(wind_estimate_low_mph < 0, 'negative_wind', NULL),
        IF(wind_estimate_high_mph < wind_estimate_low_mph, 'reversed_winds', NULL)
    ) AS rules,
    count(*) AS row_count
FROM (
    SELECT 'stored_events' AS table_name, * FROM stored_events WHERE record_status = 'confirmed'
    UNION ALL BY NAME
    SELECT 'intensity_ratings' AS table_name, * FROM intensity_ratings
)
WHERE rules != ''
GROUP BY ALL
