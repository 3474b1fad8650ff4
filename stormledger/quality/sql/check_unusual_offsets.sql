-- uses: stage_confirmed
WITH offsets AS (
    SELECT
        event_id,
        state,
        upper(trim(county, ' ')) AS county_key,
        occurred_at_utc_offset AS utc_offset,
        date_diff('minute', occurred_at_utc, occurred_at)::INT AS minutes
    FROM stage_confirmed
    WHERE county_key != '' AND occurred_at IS NOT NULL
)
SELECT
    event_id, state, county_key, utc_offset,
    first(utc_offset) OVER commonest_first AS usual_offset,
    first(uses) OVER commonest_first / count(*) OVER (PARTITION BY state, county_key) AS usual_share,
    minutes - first(minutes) OVER commonest_first AS minutes_off
FROM (SELECT *, count(*) OVER (PARTITION BY state, county_key, utc_offset) AS uses FROM offsets)
WINDOW commonest_first AS (PARTITION BY state, county_key ORDER BY uses DESC, utc_offset)
QUALIFY abs(minutes_off) > 60
