-- uses: report_arrivals
SELECT
    report_id, valid_at, state, county, city, source, remark, wfo, latitude, longitude, arrival_seq,
    count(*) OVER (PARTITION BY report_id) AS copies
FROM report_arrivals
QUALIFY arrival_seq = max(arrival_seq) OVER (PARTITION BY report_id)
