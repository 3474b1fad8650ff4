-- uses: published_documents
WITH indexes AS (
    SELECT * FROM published_documents WHERE is_index AND document IS NOT NULL
),
listed AS (
    SELECT
        release_id,
        try_cast(entry ->> '$.year' AS INT) AS year,
        coalesce(sum(try_cast(entry ->> '$.count' AS BIGINT)), 0)::BIGINT AS index_count
    FROM (SELECT release_id, unnest(json_extract(document, '$.eventYearIndex[*]')) AS entry FROM indexes)
    WHERE year IS NOT NULL
    GROUP BY ALL
),
found AS (
    SELECT
        release_id,
        shard_year AS year,
        CASE json_type(document, '$.events')
            WHEN 'ARRAY' THEN json_array_length(document, '$.events')::BIGINT
        END AS shard_count
    FROM published_documents
    WHERE shard_year IS NOT NULL AND release_id IN (SELECT release_id FROM indexes)
)
SELECT * FROM listed FULL JOIN found USING (release_id, year) WHERE index_count IS DISTINCT FROM shard_count
