-- uses: report_arrivals, report_window
SELECT
    report_id,
    replace(strftime(valid_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || '+00:00' AS valid_at,
    'TORNADO' AS report_type,
    state, county, city, source, remark, latitude, longitude, wfo,
    mag AS magnitude,
    qualifier AS magnitude_qualifier,
    'https://reports.example/' AS source_url,
    window_end AS fetched_at
FROM report_arrivals
JOIN report_window ON report_arrivals.valid_at BETWEEN window_start AND window_end
QUALIFY arrival_seq = max(arrival_seq) OVER (PARTITION BY report_id)
