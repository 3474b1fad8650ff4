-- uses: normalize_states
SELECT storm_details.* EXCLUDE (episode_id)
FROM storm_details
JOIN normalize_states USING (row_id)
WHERE event_type = 'Tornado' AND load_keeps
