-- uses: classified_events
SELECT
    state,
    county,
    count(*) FILTER (confirmed) AS confirmed_tornadoes,
    count(*) FILTER (preliminary) AS preliminary_tornado_reports,
    count(*) FILTER (significant) AS significant_tornadoes,
    (sum(injuries) FILTER (confirmed))::BIGINT AS injuries,
    last(rating_code ORDER BY rating_value, rating_code)
        FILTER (confirmed AND rating_value IS NOT NULL AND rating_code IS NOT NULL) AS max_rating
FROM classified_events
WHERE is_alabama
GROUP BY ALL
