-- uses: published_documents
WITH indexed AS (
    SELECT * FROM published_documents QUALIFY bool_or(is_index) OVER (PARTITION BY release_id)
),
events AS (
    SELECT release_id, file_path, unnest(json_extract(document, '$.events[*]')) AS event FROM indexed WHERE is_shard
),
findings (release_id, file_path, rule, failures) AS (
    SELECT release_id, 'index.json', 'index_missing', 1
    FROM published_documents GROUP BY release_id HAVING NOT bool_or(is_index)
    UNION ALL
    SELECT release_id, 'index.json', 'no_shards', 1 FROM indexed GROUP BY release_id HAVING NOT bool_or(is_shard)
    UNION ALL
    SELECT release_id, file_path, IF(document IS NULL, 'unreadable', 'wrong_version'), 1
    FROM indexed WHERE (is_index OR is_shard) AND NOT current_version
    UNION ALL
    SELECT release_id, file_path, 'missing_keys', 6 - len(list_intersect(
        json_keys(document),
        ['schemaVersion', 'sourceMode', 'generatedAt', 'sourceCoverage', 'eventCoverage', 'eventYearIndex']
    ))
    FROM indexed WHERE is_index AND document IS NOT NULL
    UNION ALL
    SELECT release_id, file_path, 'zero_events', 1
    FROM indexed
    WHERE is_index AND document IS NOT NULL
        AND coalesce(list_sum(try_cast(json_extract(document, '$.eventYearIndex[*].count') AS BIGINT[])), 0) = 0
    UNION ALL
    SELECT release_id, file_path, 'oversized', 1 FROM indexed WHERE is_shard AND strlen(file_text) > 2097152
    UNION ALL
    SELECT release_id, file_path, 'missing_event_key', 1 FROM events WHERE coalesce(event ->> '$.eventKey', '') = ''
    UNION ALL
    SELECT release_id, file_path, 'missing_offset', 1
    FROM events WHERE NOT regexp_matches(coalesce(event ->> '$.occurredAt', ''), '(Z|[+-]\d\d:\d\d)$')
)
SELECT release_id, file_path, rule, sum(failures)::BIGINT AS failures FROM findings WHERE failures > 0 GROUP BY ALL
