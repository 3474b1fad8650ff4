SELECT
    *,
    (epoch_us(checked_at) - epoch_us(last_fetched_at)) / 1e6 AS age_seconds,
    CASE
        WHEN age_seconds IS NULL OR age_seconds > 7 * 86400 THEN 'error'
        WHEN age_seconds > 2 * 86400 THEN 'warn'
        ELSE 'pass'
    END AS status
FROM (
    SELECT
        unnest(['2027-01-05', '2027-01-08', '2027-01-12']::TIMESTAMP[]) AS checked_at,
        max(fetched_at) AS last_fetched_at
    FROM storm_reports
)
