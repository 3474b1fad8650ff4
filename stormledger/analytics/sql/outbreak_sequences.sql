-- uses: classified_events
WITH paused AS (
    SELECT *, occurred_at_utc - lag(occurred_at_utc) OVER (ORDER BY occurred_at_utc) > INTERVAL 6 HOUR AS after_pause
    FROM classified_events
    WHERE confirmed AND occurred_at_utc IS NOT NULL
)
SELECT
    min(occurred_at_utc) AS started_at,
    max(occurred_at_utc) AS ended_at,
    count(*) AS tornadoes,
    count(*) FILTER (significant) AS significant_tornadoes,
    count(DISTINCT state) AS state_count,
    max(rating_value) AS max_rating_value,
    sum(greatest(fatalities, 0))::BIGINT AS fatalities,
    sum(greatest(injuries, 0))::BIGINT AS injuries
FROM (SELECT *, count(*) FILTER (after_pause) OVER (ORDER BY occurred_at_utc) AS run FROM paused)
GROUP BY run
HAVING tornadoes >= 6
