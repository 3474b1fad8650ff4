-- uses: classified_events
SELECT event_key, state, occurred_at_utc, max(occurred_at_utc) FILTER (confirmed) OVER () AS confirmed_through
FROM classified_events
QUALIFY preliminary AND occurred_at_utc <= confirmed_through
