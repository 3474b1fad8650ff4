-- uses: state_flags
SELECT event_key, 'key' AS rule
FROM stored_events
WHERE source_system IS NOT NULL AND event_id IS NOT NULL AND event_key IS DISTINCT FROM source_system || ':' || event_id
UNION ALL
SELECT event_key, 'utc'
FROM stored_events
WHERE regexp_full_match(occurred_at_utc_offset, '[+-]\d\d:\d\d')
    AND epoch_us(occurred_at) - epoch_us(occurred_at_utc) != IF(occurred_at_utc_offset[1] = '-', -60000000, 60000000)
        * (try_cast(occurred_at_utc_offset[2:3] AS BIGINT) * 60 + try_cast(occurred_at_utc_offset[5:6] AS BIGINT))
UNION ALL
SELECT event_key, 'flags'
FROM stored_events AS events
LEFT JOIN state_flags AS due USING (state)
WHERE state IS NOT NULL
    AND [events.is_alabama, events.is_dixie_cohort, events.is_tornado_cohort]
        IS DISTINCT FROM [due.is_alabama IS TRUE, due.is_dixie_cohort IS TRUE, due.is_tornado_cohort IS TRUE]
UNION ALL
SELECT event_key, 'rating'
FROM stored_events
WHERE record_status = 'confirmed' AND to_json(struct_pack(
    rating_code, scale_system, rating_value, intensity_class,
    wind_estimate_low_mph, wind_estimate_high_mph, wind_estimate_note
)) NOT IN (SELECT to_json(intensity_ratings) FROM intensity_ratings)
