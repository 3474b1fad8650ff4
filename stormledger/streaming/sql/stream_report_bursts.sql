-- uses: dedupe_reports
WITH reports AS (
    SELECT upper(regexp_replace(wfo, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS wfo, valid_at, state
    FROM dedupe_reports
),
paused AS (
    SELECT *, valid_at - lag(valid_at) OVER (PARTITION BY wfo ORDER BY valid_at) > INTERVAL 30 MINUTE AS after_pause
    FROM reports
    WHERE wfo != ''
)
SELECT
    wfo,
    min(valid_at) AS started_at,
    max(valid_at) AS ended_at,
    count(*) AS reports,
    count(DISTINCT state) AS state_count
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY wfo ORDER BY valid_at) AS burst FROM paused)
GROUP BY wfo, burst
HAVING count(*) >= 3
