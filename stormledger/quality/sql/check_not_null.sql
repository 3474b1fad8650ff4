SELECT event_key, event_id, unnest(list_where(
    ['event_key', 'event_id', 'occurred_at', 'occurred_at_utc', 'occurred_at_utc_offset', 'state'],
    [
        event_key IS NULL, event_id IS NULL, occurred_at IS NULL, occurred_at_utc IS NULL,
        occurred_at_utc_offset IS NULL, state IS NULL
    ]
)) AS column_name
FROM stored_events
