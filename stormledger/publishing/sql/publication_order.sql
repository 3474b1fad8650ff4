-- uses: shown_events
SELECT
    year(occurred_at)::INT AS year,
    row_number() OVER (PARTITION BY year(occurred_at) ORDER BY occurred_at_utc DESC NULLS LAST, event_key) AS position,
    event_key,
    occurred_at_utc
FROM shown_events
WHERE publishable
