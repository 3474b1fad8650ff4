SELECT event_key, count(*) AS row_count, count(DISTINCT stored_events) AS version_count
FROM stored_events
WHERE event_key IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
