-- uses: latest_revision_files, normalize_states, parse_local_times
SELECT
    file_name,
    CASE
        WHEN (file_year BETWEEN 1950 AND 2027) IS NOT TRUE THEN 'unused_file'
        WHEN event_type IS DISTINCT FROM 'Tornado' THEN 'other_type'
        WHEN NOT extract_keeps THEN 'other_state'
        WHEN NOT load_keeps THEN 'state_spelling'
        WHEN coalesce(event_id, '') = '' THEN 'loaded_without_id'
        WHEN occurred_at IS NULL THEN 'loaded_undated'
        ELSE 'loaded'
    END AS outcome,
    count(*) AS row_count
FROM storm_details
JOIN normalize_states USING (row_id)
JOIN parse_local_times USING (row_id)
LEFT JOIN latest_revision_files USING (file_name)
GROUP BY ALL
