-- uses: shown_events, event_year_index
WITH confirmed AS (
    SELECT * FROM shown_events WHERE publishable AND record_status = 'confirmed' AND occurred_at_utc IS NOT NULL
),
reports AS (
    SELECT * FROM shown_events WHERE publishable AND record_status = 'preliminary' AND occurred_at_utc IS NOT NULL
)
SELECT
    year,
    (row_number() OVER (ORDER BY year DESC))::INT AS position,
    event_count,
    '2.0' AS schema_version,
    '2027-01-05T00:00:00+00:00' AS generated_at,
    (SELECT first(shown ORDER BY occurred_at_utc DESC, event_key, shown) FROM confirmed) AS confirmed_through,
    (SELECT first(shown ORDER BY occurred_at_utc, event_key, shown) FROM reports) AS preliminary_from,
    (SELECT first(shown ORDER BY occurred_at_utc DESC, event_key, shown) FROM reports) AS preliminary_through,
    (SELECT count(*) FROM shown_events WHERE publishable AND record_status = 'preliminary') AS preliminary_count
FROM event_year_index
