-- Every arrival of a dated cohort tornado report, with its id.
-- uses: filter_preliminary_reports, parse_report_times, report_identity
SELECT * EXCLUDE (point), point[1] AS latitude, point[2] AS longitude
FROM (
    SELECT
        report_id,
        valid_at,
        upper(state) AS state,
        nullif(COLUMNS(['county', 'city', 'source', 'remark', 'wfo', 'mag', 'qualifier']), ''),
        list_transform(
            list_transform([lat, lon], lambda text: try_cast(regexp_extract(
                text, '^[\s\v\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v\x85\pZ]*$', 1
            ) AS DOUBLE)),
            lambda degrees: IF(isfinite(degrees), degrees, NULL)
        ) AS point,
        arrival_seq,
        fetched_at
    FROM filter_preliminary_reports
    JOIN parse_report_times USING (arrival_seq)
    JOIN report_identity USING (arrival_seq)
    WHERE valid_at IS NOT NULL
)
