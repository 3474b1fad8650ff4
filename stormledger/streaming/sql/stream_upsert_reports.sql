-- uses: report_arrivals
SELECT
    report_id, valid_at, state, source, remark, qualifier, arrival_seq,
    count(*) OVER report AS copies,
    min(fetched_at) OVER report AS first_fetched_at,
    max(fetched_at) OVER report AS last_fetched_at
FROM report_arrivals
WINDOW report AS (PARTITION BY report_id)
QUALIFY arrival_seq = max(arrival_seq) OVER report
