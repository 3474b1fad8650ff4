-- uses: shown_events
SELECT year(occurred_at)::INT AS year, count(*) AS event_count FROM shown_events WHERE publishable GROUP BY ALL
