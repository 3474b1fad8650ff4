-- uses: baseline_extract, missing_source_years
SELECT
    file_year,
    file_name,
    count(event_type) AS event_count,
    (SELECT count(*) FROM baseline_extract) AS total_events
FROM missing_source_years
LEFT JOIN baseline_extract USING (file_year)
WHERE job = 'baseline'
GROUP BY file_year, file_name
