-- uses: classified_events
WITH best_rows AS (
    SELECT DISTINCT ON (state, decade, event_key) *
    FROM classified_events
    WHERE confirmed AND event_key IS NOT NULL AND state IS NOT NULL AND occurred_at IS NOT NULL
    ORDER BY fatalities DESC, injuries DESC, property_damage_usd DESC
)
SELECT
    state,
    decade,
    (row_number() OVER (
        PARTITION BY state, decade ORDER BY fatalities DESC, injuries DESC, property_damage_usd DESC, event_key
    ))::INT AS impact_rank,
    event_key, fatalities, injuries, property_damage_usd
FROM best_rows
QUALIFY impact_rank <= 10
