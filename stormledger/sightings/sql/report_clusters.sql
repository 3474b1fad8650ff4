-- uses: dedupe_reports
WITH RECURSIVE placed AS (
    SELECT report_id, valid_at, radians(latitude) AS north, radians(longitude) AS east
    FROM dedupe_reports
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
),
links AS MATERIALIZED (
    SELECT a.report_id, b.report_id AS neighbour
    FROM placed AS a
    JOIN placed AS b ON b.valid_at BETWEEN a.valid_at - INTERVAL 10 MINUTE AND a.valid_at + INTERVAL 10 MINUTE
    WHERE 2 * 3958.8 * asin(least(1, sqrt(
        sin((b.north - a.north) / 2) ** 2 + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ** 2
    ))) <= 3
),
reached AS (
    SELECT report_id, report_id AS origin FROM dedupe_reports
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (report_id) WHERE origin < neighbour
)
SELECT
    report_id,
    cluster_id,
    count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
    min(valid_at) OVER (PARTITION BY cluster_id) AS cluster_started_at
FROM dedupe_reports
JOIN (SELECT report_id, min(origin) AS cluster_id FROM reached GROUP BY ALL) USING (report_id)
