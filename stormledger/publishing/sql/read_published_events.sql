-- uses: published_documents
WITH events AS (
    SELECT release_id, shard_year, generate_subscripts(events, 1)::INT AS position, unnest(events) AS event
    FROM (SELECT *, json_extract(document, '$.events[*]') AS events FROM published_documents)
    WHERE shard_year IS NOT NULL AND current_version
),
timed AS (
    SELECT *, regexp_extract(
        event ->> '$.occurredAt',
        '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)(Z|[+-]\d\d:\d\d)?$',
        ['clock', 'zone']
    ) AS shown
    FROM events
)
SELECT
    release_id, shard_year, position,
    event ->> '$.eventKey' AS event_key,
    array_to_string(try_cast(json_extract(event, '$.regionIds') AS VARCHAR[]), ',') AS region_ids,
    try_cast(shown.clock AS TIMESTAMP) AS occurred_at,
    occurred_at - to_minutes(CASE
        WHEN shown.zone = 'Z' THEN 0
        ELSE IF(shown.zone[1] = '-', -1, 1) * (try_cast(shown.zone[2:3] AS INT) * 60 + try_cast(shown.zone[5:6] AS INT))
    END) AS occurred_at_utc,
    event ->> '$.state' AS state,
    event ->> '$.county' AS county,
    event ->> '$.ratingCode' AS rating_code,
    try_cast(event ->> '$.ratingValue' AS INT) AS rating_value,
    try_cast(event ->> '$.pathLengthMiles' AS DOUBLE) AS path_length_miles,
    try_cast(event ->> '$.beginLatitude' AS DOUBLE) AS begin_latitude,
    try_cast(event ->> '$.beginLongitude' AS DOUBLE) AS begin_longitude,
    try_cast(event ->> '$.injuries' AS INT) AS injuries,
    try_cast(event ->> '$.fatalities' AS INT) AS fatalities,
    try_cast(event ->> '$.propertyDamageUsd' AS DOUBLE) AS property_damage_usd,
    event ->> '$.narrative' AS narrative,
    event ->> '$.recordStatus' AS record_status
FROM timed
