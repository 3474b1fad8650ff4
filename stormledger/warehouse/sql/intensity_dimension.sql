WITH expected AS (
    SELECT unnest(['F' || step, 'EF' || step]) AS code FROM range(6) AS steps (step)
    UNION ALL SELECT 'Unknown'
)
SELECT
    coalesce(rating_code, code) AS rating_code,
    intensity_ratings.* EXCLUDE (rating_code),
    intensity_ratings.rating_code IS NULL AS is_missing,
    list_contains([
        scale_system IN ('F', 'EF') AND (rating_value < 0 OR rating_value > 5),
        scale_system = 'Unknown' AND rating_value IS NOT NULL,
        wind_estimate_low_mph < 0,
        wind_estimate_high_mph < wind_estimate_low_mph
    ], true) AS is_invalid
FROM intensity_ratings
FULL JOIN expected ON rating_code = code
