-- uses: state_flags
SELECT
    event_key,
    state,
    IF(state IS NULL, NULL, COLUMNS(['is_alabama', 'is_dixie_cohort', 'is_tornado_cohort']) IS TRUE)
FROM (SELECT event_key, state FROM stored_events)
LEFT JOIN state_flags USING (state)
