-- uses: classified_events
SELECT
    row_number() OVER (ORDER BY occurred_at_utc DESC, event_key, occurred_at, state, county, rating_code) AS position,
    event_key, occurred_at, occurred_at_utc, state, county, rating_code
FROM classified_events
WHERE year BETWEEN 2000 AND 2026 AND is_dixie_cohort AND significant
    AND concat_ws(' ', narrative, county, begin_location, end_location) ILIKE '%roof%'
