WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, unnest(starts) AS start, unnest(
        list_transform(starts, lambda s: array_to_string(words[s:s + width - 1], ' '))
    ) AS passage
    FROM (
        SELECT *, range(1, len(words) - width + 2) AS starts
        FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 10)
    )
), hits AS (
    SELECT d.id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(i.id::VARCHAR))) AS item_ids
    FROM windows AS d JOIN windows AS i ON d.passage = i.passage, unnest(range(d.start, d.start + d.width)) AS p(place)
    WHERE i.is_item AND NOT d.is_item
    GROUP BY d.id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
