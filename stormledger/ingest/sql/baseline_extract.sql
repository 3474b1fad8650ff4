-- uses: source_values, latest_revision_files, normalize_states
SELECT file_year, source_values.* EXCLUDE (row_id, file_name)
FROM source_values
JOIN latest_revision_files USING (file_name)
JOIN normalize_states USING (row_id)
WHERE file_year BETWEEN 1950 AND 2024 AND event_type = 'Tornado' AND extract_keeps
