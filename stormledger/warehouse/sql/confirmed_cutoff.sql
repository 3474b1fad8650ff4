-- uses: loaded_rows
SELECT max(occurred_at_utc) AS cutoff FROM loaded_rows
