-- uses: classified_events
SELECT
    cell_millidegrees,
    floor(begin_latitude / (cell_millidegrees / 1000))::INT AS cell_row,
    floor(begin_longitude / (cell_millidegrees / 1000))::INT AS cell_col,
    count(*) FILTER (confirmed) AS confirmed_tornadoes,
    count(*) FILTER (preliminary) AS preliminary_tornado_reports,
    count(*) FILTER (significant) AS significant_tornadoes,
    max(rating_value) FILTER (confirmed) AS max_rating_value
FROM (SELECT *, unnest([4000, 1000, 250]) AS cell_millidegrees FROM classified_events WHERE has_begin)
GROUP BY ALL
