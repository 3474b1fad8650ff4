-- uses: listed_revisions, loadable_rows, report_arrivals
WITH runs AS (
    SELECT unnest(generate_series(TIMESTAMP '2025-02-01', TIMESTAMP '2027-01-01', INTERVAL 1 MONTH)) AS clock
),
picks AS (
    SELECT clock, max(file_name) AS file_name
    FROM runs
    JOIN listed_revisions ON revision < strftime(clock, '%Y%m%d') AND file_year BETWEEN 1950 AND 2027
    GROUP BY clock, file_year
),
held AS (
    SELECT clock, max(occurred_at_utc) AS cutoff, count(row_id) AS confirmed_rows
    FROM runs
    LEFT JOIN picks USING (clock)
    LEFT JOIN loadable_rows USING (file_name)
    GROUP BY clock
)
SELECT clock::DATE AS run_date, cutoff, confirmed_rows, count(DISTINCT report_id) AS preliminary_reports
FROM held
LEFT JOIN report_arrivals ON fetched_at < clock AND valid_at BETWEEN cutoff + INTERVAL 1 SECOND AND clock
GROUP BY ALL
