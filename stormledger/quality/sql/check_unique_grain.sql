SELECT
    state, county, occurred_at_utc, begin_latitude, begin_longitude,
    count(*) AS row_count,
    count(DISTINCT event_key) AS key_count
FROM stored_events
GROUP BY ALL
HAVING row_count > 1
