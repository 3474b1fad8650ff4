-- uses: report_arrivals
SELECT state, date_trunc('hour', valid_at) AS hour_start, count(DISTINCT report_id) AS reports, count(*) AS arrivals
FROM report_arrivals
GROUP BY ALL
