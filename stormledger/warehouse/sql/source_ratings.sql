-- Each source tornado's rating as spelled and as normalized.
SELECT
    row_id,
    tor_f_scale,
    coalesce(nullif(regexp_extract(upper(tor_f_scale), '^ *(E?F[0-5]) *$', 1), ''), 'Unknown') AS normalized
FROM storm_details
WHERE event_type = 'Tornado'
