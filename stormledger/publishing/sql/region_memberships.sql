-- uses: shown_events
SELECT state, region_ids, count(*) AS event_count FROM shown_events GROUP BY ALL
