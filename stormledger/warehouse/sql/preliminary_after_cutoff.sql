-- uses: dedupe_reports, confirmed_cutoff
SELECT report_id AS event_id, valid_at AS occurred_at_utc, state, county
FROM dedupe_reports
WHERE valid_at > (SELECT cutoff FROM confirmed_cutoff)
