-- uses: shown_events
SELECT event_key, shown AS occurred_at FROM shown_events
