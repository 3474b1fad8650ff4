-- uses: dedupe_reports, report_window
WITH spans AS (
    SELECT *, least(span_start + INTERVAL 31 DAY, window_end) AS span_end
    FROM (SELECT *, unnest(range(window_start, window_end, INTERVAL 31 DAY)) AS span_start FROM report_window)
)
SELECT
    (row_number() OVER (ORDER BY span_start))::INT AS span_number,
    cutoff, span_start, span_end,
    count(report_id) AS report_count,
    coalesce(sum(copies), 0)::BIGINT AS arrival_count
FROM spans
LEFT JOIN dedupe_reports
    ON valid_at BETWEEN span_start AND span_end AND (valid_at < span_end OR span_end = window_end)
GROUP BY cutoff, span_start, span_end
