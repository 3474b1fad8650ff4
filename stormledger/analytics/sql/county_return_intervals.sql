-- uses: classified_events
WITH days AS (
    SELECT DISTINCT state_key AS state, county_key, occurred_at::DATE AS day
    FROM classified_events
    WHERE significant AND occurred_at IS NOT NULL AND state_key IS NOT NULL AND county_key IS NOT NULL
)
SELECT
    state,
    county_key,
    count(*) AS tornado_days,
    min(day) AS first_day,
    max(day) AS last_day,
    avg(gap) AS mean_gap_days,
    max(gap)::INT AS longest_gap_days,
    first(day ORDER BY gap DESC, day) FILTER (gap IS NOT NULL) AS longest_gap_start
FROM (SELECT *, lead(day) OVER (PARTITION BY state, county_key ORDER BY day) - day AS gap FROM days)
GROUP BY ALL
