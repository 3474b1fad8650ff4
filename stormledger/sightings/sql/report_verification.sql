-- uses: match_reports_to_events
SELECT
    coalesce(nullif(upper(trim(wfo, ' ')), ''), 'UNKNOWN') AS wfo,
    coalesce(nullif(upper(trim(source, ' ')), ''), 'UNKNOWN') AS source,
    count(*) AS reports,
    count(event_id) AS matched_reports,
    count(DISTINCT event_id) AS matched_events,
    count(event_id) / count(*) AS matched_share,
    avg(miles_apart) AS mean_miles_apart
FROM match_reports_to_events
JOIN dedupe_reports USING (report_id)
GROUP BY 1, 2
