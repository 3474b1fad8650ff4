-- The stored events, with the classes that are counted and the keys that they are grouped by.
SELECT
    *,
    record_status = 'confirmed' AS confirmed,
    record_status = 'preliminary' AS preliminary,
    confirmed AND rating_value >= 2 AS significant,
    year(occurred_at)::INT AS year,
    (year // 10 * 10)::INT AS decade,
    nullif(upper(trim(state, ' ')), '') AS state_key,
    nullif(upper(trim(county, ' ')), '') AS county_key,
    abs(begin_latitude) <= 90 AND abs(begin_longitude) <= 180 AS has_begin,
    abs(end_latitude) <= 90 AND abs(end_longitude) <= 180 AS has_end
FROM stored_events
