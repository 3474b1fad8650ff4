-- uses: event_fact
SELECT event_key, occurred_at, occurred_at_utc, state, county, rating_code, injuries, source_attribution, record_status
FROM event_fact
