-- uses: parse_report_times
SELECT
    fetched_at::DATE AS fetch_day,
    count(*) AS row_count,
    count(*) - count(valid_at) AS unreadable_rows,
    count(*) FILTER (valid_at > fetched_at) AS future_rows,
    count(*) FILTER (valid_at < fetched_at - INTERVAL 2 DAY) AS late_rows,
    max(valid_at) FILTER (valid_at <= fetched_at) AS newest_report_at,
    max(epoch_us(fetched_at) - epoch_us(valid_at)) FILTER (valid_at <= fetched_at) / 1e6 AS max_delay_seconds
FROM storm_reports
JOIN parse_report_times USING (arrival_seq)
GROUP BY ALL
