-- uses: classified_events
WITH candidates AS (
    SELECT state_key, county_key, occurred_at_utc AS previous_at_utc, min(event_key) AS previous_event_key
    FROM classified_events
    WHERE significant AND event_key IS NOT NULL AND occurred_at_utc IS NOT NULL
    GROUP BY ALL
)
SELECT
    event_key, occurred_at_utc, previous_event_key, previous_at_utc,
    (epoch_us(occurred_at_utc) - epoch_us(previous_at_utc)) / 1e6 / 86400 AS days_since
FROM classified_events AS events
ASOF LEFT JOIN candidates
    ON events.state_key = candidates.state_key AND events.county_key = candidates.county_key
    AND occurred_at_utc > previous_at_utc
