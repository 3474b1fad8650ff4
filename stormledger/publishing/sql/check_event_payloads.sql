-- uses: shown_events
SELECT *, count(*) AS row_count FROM (SELECT event_key, unnest(broken) AS rule FROM shown_events) GROUP BY ALL
