-- uses: classified_events
SELECT
    state_key AS state,
    county_key,
    first(county ORDER BY uses DESC, county) AS county_name,
    count(DISTINCT county) AS spellings,
    count(*) AS event_count,
    min(year) AS first_year,
    max(year) AS last_year,
    avg(begin_latitude) FILTER (has_begin) AS mean_latitude,
    avg(begin_longitude) FILTER (has_begin) AS mean_longitude
FROM (SELECT *, count(*) OVER (PARTITION BY state_key, county) AS uses FROM classified_events)
WHERE state_key IS NOT NULL AND county_key IS NOT NULL
GROUP BY state_key, county_key
