-- uses: latest_revision_files
SELECT
    file_year::INT AS file_year,
    IF(file_year <= 2024, 'baseline', 'refresh') AS job,
    file_name,
    CASE WHEN file_name IS NOT NULL THEN 'found' WHEN file_year = 2027 THEN 'skipped' ELSE 'error' END AS status
FROM generate_series(1950, 2027) AS years (file_year)
LEFT JOIN latest_revision_files USING (file_year)
