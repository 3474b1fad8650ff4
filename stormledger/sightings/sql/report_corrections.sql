-- uses: report_arrivals
WITH first_arrivals AS (
    SELECT report_id, arrival_seq, feed.fetched_at, list_transform(
        [valid, feed.wfo, typetext, feed.city, feed.county, feed.state, lat, lon],
        lambda field: regexp_replace(coalesce(field, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
    ) AS sighting
    FROM (SELECT report_id, min(arrival_seq) AS arrival_seq FROM report_arrivals GROUP BY ALL)
    JOIN storm_reports AS feed USING (arrival_seq)
)
SELECT
    report_id,
    arg_max(report_id, arrival_seq) OVER (PARTITION BY sighting) AS current_report_id,
    (row_number() OVER (PARTITION BY sighting ORDER BY arrival_seq))::INT AS version,
    (count(*) OVER (PARTITION BY sighting))::INT AS version_count,
    fetched_at AS first_fetched_at
FROM first_arrivals
QUALIFY version_count > 1
