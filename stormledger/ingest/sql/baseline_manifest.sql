-- uses: baseline_append
SELECT
    'Yearly details files of the confirmed storm events feed' AS source,
    '2027-01-05T00:00:00+00:00' AS retrieved_at,
    min(file_year) AS first_year,
    max(file_year) AS last_year,
    count(file_name)::INT AS file_count,
    max(total_events) AS event_count
FROM baseline_append
