-- uses: regional_events
SELECT event_key, state, region FROM regional_events
