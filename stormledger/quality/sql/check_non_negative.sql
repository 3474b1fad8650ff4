SELECT event_key, 'injuries' AS column_name, injuries AS bad_value FROM stored_events WHERE injuries < 0
UNION ALL
SELECT event_key, 'fatalities', fatalities FROM stored_events WHERE fatalities < 0
