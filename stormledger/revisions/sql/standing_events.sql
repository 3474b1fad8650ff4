-- Each event of each listed file, by its last row, with the file's number among its year's revisions.
-- uses: listed_revisions, source_values
SELECT file_year, revision, release_number, source_values.* EXCLUDE (row_id, file_name)
FROM source_values
JOIN (
    SELECT *, row_number() OVER (PARTITION BY file_year ORDER BY revision) AS release_number FROM listed_revisions
) USING (file_name)
WHERE event_id IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY file_name, event_id)
