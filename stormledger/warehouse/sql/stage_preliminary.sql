-- The empty first branch supplies the columns that reports lack.
-- uses: stage_confirmed, ingest_preliminary, state_flags
SELECT * EXCLUDE (is_alabama, is_dixie_cohort, is_tornado_cohort) FROM stage_confirmed WHERE false
UNION ALL BY NAME
SELECT
    report_id AS event_id,
    valid_at[:-7]::TIMESTAMP AS occurred_at,
    occurred_at AS occurred_at_utc,
    valid_at[-6:] AS occurred_at_utc_offset,
    county, city AS begin_location, latitude AS begin_latitude, longitude AS begin_longitude,
    remark AS narrative, source_url, source AS source_attribution, wfo, fetched_at,
    state_flags.*
FROM ingest_preliminary
JOIN state_flags USING (state)
