-- uses: regional_events
WITH days AS (
    SELECT day::DATE AS calendar_day, unnest(['alabama', 'dixie', 'tornado']) AS region
    FROM range(DATE '2026-01-01', DATE '2027-01-01', INTERVAL 1 DAY) AS calendar (day)
),
to_date AS (
    SELECT grid.*, count(*) FILTER (confirmed) AS confirmed, count(*) FILTER (preliminary) AS preliminary
    FROM (SELECT *, unnest(generate_series(1996, 2026)) AS year FROM days) AS grid
    LEFT JOIN regional_events AS events
        ON events.region = grid.region AND events.year = grid.year
        AND month(occurred_at) * 100 + day(occurred_at) <= month(calendar_day) * 100 + day(calendar_day)
    GROUP BY ALL
)
SELECT
    region,
    calendar_day,
    arg_max(confirmed, year) AS confirmed_to_date,
    arg_max(preliminary, year) AS preliminary_to_date,
    sum(confirmed) FILTER (year < 2026) / 30 AS normal_to_date,
    max(confirmed) FILTER (year < 2026) AS record_to_date
FROM to_date
GROUP BY ALL
