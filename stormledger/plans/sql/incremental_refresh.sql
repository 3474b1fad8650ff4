-- uses: event_fact, listed_revisions, loadable_rows, report_arrivals
WITH earlier_confirmed AS (
    SELECT *
    FROM loadable_rows
    WHERE file_name IN (
        SELECT max(file_name) FROM listed_revisions
        WHERE revision < '20261001' AND file_year BETWEEN 1950 AND 2027
        GROUP BY file_year
    )
),
both_facts (run, record_status, year, event_key) AS (
    SELECT 1, 'confirmed', occurred_at[1:4]::INT, 'ncei_storm_events:' || event_id FROM earlier_confirmed
    UNION ALL
    SELECT DISTINCT 1, 'preliminary', year(valid_at), 'iem_lsr:' || report_id
    FROM report_arrivals
    WHERE fetched_at < '2026-10-01'
        AND valid_at BETWEEN (SELECT max(occurred_at_utc) + INTERVAL 1 SECOND FROM earlier_confirmed) AND '2026-10-01'
    UNION ALL
    SELECT 2, record_status, year(occurred_at), event_key FROM event_fact
)
SELECT
    record_status,
    year::INT AS year,
    count(*) FILTER (run = 1) AS rows_before,
    count(*) FILTER (run = 2) AS rows_after,
    count(DISTINCT event_key) - count(DISTINCT event_key) FILTER (run = 1) AS keys_added,
    count(DISTINCT event_key) - count(DISTINCT event_key) FILTER (run = 2) AS keys_removed
FROM both_facts
GROUP BY ALL
