-- No document with an event fits into the second attempt's 100 bytes.
-- uses: shown_events
WITH offered AS (
    SELECT *, unnest(list_where(
        [1, 2, 3, 4], [publishable, publishable, true, publishable AND record_status = 'confirmed']
    )) AS attempt
    FROM shown_events
),
attempts AS (
    SELECT
        attempt::INT AS attempt,
        count(publishable) AS events,
        count(DISTINCT year(occurred_at))::INT AS years,
        CASE
            WHEN bool_or(NOT publishable) THEN 'invalid_events'
            WHEN events = 0 THEN 'no_events'
            WHEN numbers.attempt = 2 THEN 'over_budget'
            ELSE 'published'
        END AS outcome
    FROM generate_series(1, 4) AS numbers (attempt)
    LEFT JOIN offered USING (attempt)
    GROUP BY numbers.attempt
)
SELECT
    attempt,
    outcome,
    coalesce(last_value(IF(outcome = 'published', events, NULL) IGNORE NULLS) OVER so_far, 0) AS live_events,
    coalesce(last_value(IF(outcome = 'published', years, NULL) IGNORE NULLS) OVER so_far, 0) AS live_years
FROM attempts
WINDOW so_far AS (ORDER BY attempt)
