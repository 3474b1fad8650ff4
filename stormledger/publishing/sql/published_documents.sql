-- The published files, with their content if it is one JSON object.
SELECT
    *,
    IF(json_type(try_cast(file_text AS JSON)) = 'OBJECT', try_cast(file_text AS JSON), NULL) AS document,
    (json_extract(document, '$.schemaVersion')::VARCHAR = '"2.0"') IS TRUE AS current_version,
    file_path = 'index.json' AS is_index,
    regexp_full_match(file_path, 'events/[^/]*\.json') AS is_shard,
    try_cast(regexp_extract(file_path, '^events/(\d{4})\.json$', 1) AS INT) AS shard_year
FROM published_files
