-- uses: shown_events
SELECT
    first(shown ORDER BY occurred_at_utc DESC, event_key, shown) FILTER (dated = 'confirmed') AS confirmed_through,
    first(shown ORDER BY occurred_at_utc, event_key, shown) FILTER (dated = 'preliminary') AS preliminary_from,
    first(shown ORDER BY occurred_at_utc DESC, event_key, shown) FILTER (dated = 'preliminary') AS preliminary_through,
    count(*) FILTER (record_status = 'preliminary') AS preliminary_count
FROM (SELECT *, IF(shown IS NULL OR occurred_at_utc IS NULL, NULL, record_status) AS dated FROM shown_events)
