-- uses: regional_events
SELECT *, confirmed_tornadoes / sum(confirmed_tornadoes) OVER (PARTITION BY region) AS share_of_region
FROM (
    SELECT
        region,
        hour(occurred_at)::INT AS local_hour,
        count(*) AS confirmed_tornadoes,
        count(*) FILTER (significant) AS significant_tornadoes,
        count(*) FILTER (fatalities > 0) AS deadly_tornadoes,
        sum(greatest(fatalities, 0))::BIGINT AS fatalities
    FROM regional_events
    WHERE confirmed AND occurred_at IS NOT NULL
    GROUP BY ALL
)
