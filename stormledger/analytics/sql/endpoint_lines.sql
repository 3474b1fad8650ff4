-- uses: classified_events
WITH lines AS (
    SELECT
        event_key, path_length_miles,
        radians(begin_latitude) AS a,
        radians(end_latitude) AS b,
        radians(end_longitude) - radians(begin_longitude) AS east
    FROM classified_events
    WHERE confirmed AND has_begin AND has_end
)
SELECT
    event_key,
    path_length_miles,
    2 * 3958.8 * asin(least(1, sqrt(sin((b - a) / 2) ** 2 + cos(a) * cos(b) * sin(east / 2) ** 2))) AS line_miles,
    CASE WHEN a != b OR east != 0
        THEN (degrees(atan2(sin(east) * cos(b), cos(a) * sin(b) - sin(a) * cos(b) * cos(east))) + 360) % 360
    END AS bearing_degrees,
    CASE
        WHEN (isfinite(path_length_miles) AND path_length_miles > 0) IS NOT TRUE THEN 'no_length'
        WHEN path_length_miles < 0.5 * line_miles - 1 THEN 'too_short'
        WHEN path_length_miles > 2 * line_miles + 1 THEN 'too_long'
        ELSE 'plausible'
    END AS verdict
FROM lines
