-- uses: loaded_rows
SELECT
    event_id,
    occurred_at AS time_text,
    occurred_at[1:19]::TIMESTAMP AS occurred_at,
    occurred_at_utc,
    occurred_at[20:] AS occurred_at_utc_offset
FROM loaded_rows
