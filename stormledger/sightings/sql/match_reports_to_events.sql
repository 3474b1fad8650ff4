-- uses: dedupe_reports, stage_confirmed, confirmed_cutoff
WITH checked AS (
    SELECT *
    FROM dedupe_reports
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND valid_at <= (SELECT cutoff FROM confirmed_cutoff)
),
candidates AS (
    SELECT
        report_id,
        event_id,
        abs(epoch_us(valid_at) - epoch_us(occurred_at_utc)) / 1e6 AS seconds_apart,
        2 * 3958.8 * asin(least(1, sqrt(greatest(0,
            sin(radians(begin_latitude - latitude) / 2) ** 2
            + cos(radians(latitude)) * cos(radians(begin_latitude)) * sin(radians(begin_longitude - longitude) / 2) ** 2
        )))) AS miles_apart
    FROM checked
    JOIN stage_confirmed ON occurred_at_utc BETWEEN valid_at - INTERVAL 30 MINUTE AND valid_at + INTERVAL 30 MINUTE
    WHERE event_id IS NOT NULL AND abs(begin_latitude) <= 90 AND abs(begin_longitude) <= 180
)
SELECT report_id, event_id, seconds_apart, miles_apart
FROM checked
LEFT JOIN (
    SELECT DISTINCT ON (report_id) *
    FROM candidates
    WHERE miles_apart <= 10
    ORDER BY seconds_apart, event_id, miles_apart
) USING (report_id)
