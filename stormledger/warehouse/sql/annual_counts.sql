-- uses: classified_events
SELECT
    year,
    count(*) FILTER (confirmed) AS confirmed_tornadoes,
    count(*) FILTER (preliminary) AS preliminary_tornado_reports,
    count(*) FILTER (significant) AS significant_tornadoes
FROM classified_events
WHERE is_alabama
GROUP BY ALL
