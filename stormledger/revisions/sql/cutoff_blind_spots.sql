-- uses: loaded_rows, dedupe_reports, confirmed_cutoff
WITH classified AS (
    SELECT
        *,
        CASE
            WHEN valid_at > global_cutoff THEN 'admitted'
            WHEN valid_at <= state_cutoff THEN 'superseded'
            WHEN valid_at IS NOT NULL THEN 'hidden'
        END AS class
    FROM (
        SELECT state, state_cutoff, (SELECT cutoff FROM confirmed_cutoff) AS global_cutoff, valid_at
        FROM dedupe_reports
        FULL JOIN (SELECT state, max(occurred_at_utc) AS state_cutoff FROM loaded_rows GROUP BY state) USING (state)
    )
)
SELECT
    state, state_cutoff, global_cutoff,
    count(*) FILTER (class = 'admitted') AS admitted,
    count(*) FILTER (class = 'superseded') AS superseded,
    count(*) FILTER (class = 'hidden') AS hidden
FROM classified
GROUP BY ALL
