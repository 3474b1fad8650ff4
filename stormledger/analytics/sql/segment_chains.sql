-- uses: classified_events
WITH RECURSIVE segments AS (
    SELECT * FROM classified_events QUALIFY count(event_key) OVER (PARTITION BY event_key) = 1 AND confirmed
),
links AS (
    SELECT unnest([a.event_key, b.event_key]) AS event_key, unnest([b.event_key, a.event_key]) AS neighbour
    FROM segments AS a
    JOIN segments AS b ON a.end_latitude = b.begin_latitude AND a.end_longitude = b.begin_longitude
    WHERE a.has_end
        AND b.occurred_at_utc > a.occurred_at_utc
        AND b.occurred_at_utc <= a.occurred_at_utc + INTERVAL 1 HOUR
),
reached AS (
    SELECT event_key, event_key AS origin FROM links
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (event_key) WHERE origin < neighbour
)
SELECT
    chain_key,
    count(*) AS segments,
    min(occurred_at_utc) AS started_at,
    max(occurred_at_utc) AS last_segment_at,
    max(rating_value) AS max_rating_value,
    sum(IF(isfinite(path_length_miles), greatest(path_length_miles, 0), 0)) AS path_length_miles,
    sum(greatest(injuries, 0))::BIGINT AS injuries,
    sum(greatest(fatalities, 0))::BIGINT AS fatalities
FROM segments
JOIN (SELECT event_key, min(origin) AS chain_key FROM reached GROUP BY ALL) USING (event_key)
GROUP BY chain_key
