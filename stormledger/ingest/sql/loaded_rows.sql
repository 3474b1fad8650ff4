-- The loadable rows of each year's newest file.
-- uses: loadable_rows, latest_revision_files
SELECT *
FROM loadable_rows
WHERE file_name IN (SELECT file_name FROM latest_revision_files WHERE file_year BETWEEN 1950 AND 2027)
